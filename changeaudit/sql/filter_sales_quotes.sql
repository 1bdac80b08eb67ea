-- Key-report rows classified exactly Sales.
SELECT * FROM key_report WHERE quote_classification = 'Sales'
