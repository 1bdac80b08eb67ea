"""changeaudit: audit how sales-quote records change over time, on Spark.

Two families of jobs:

* Change history: parse fetched change-history HTML pages into audit rows,
  attach quote metadata from the newest key report, remove noise, normalize
  values, deduplicate and order the result by change time.
* Snapshot changelog: collapse archived parts-report snapshots to one row per
  quote version and compare neighbouring snapshots, listing added parts,
  removed parts and status changes.

Every operation is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function so that jobs compose with ``DataFrame.transform`` and run as one
Catalyst plan.
"""

__version__ = "0.1.0"
