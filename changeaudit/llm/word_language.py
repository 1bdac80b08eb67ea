"""Tell a text's language by how few phrases of known text it can be pieced together from.

Cross-parsing: a text is cut into the longest phrases that occur somewhere in
a language's known text. Text of that language falls into few long phrases,
other text into many short ones, so the language with the fewest phrases per
letter wins. The more text is known of a language, the longer its phrases get
by chance, so a phrase counts as much as it takes to say where it stands in
the known text: the logarithm of that text's length.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeaudit.llm.batches import kept, map_texts

#: The answer for texts without letters.
UNDETERMINED = "und"
#: Documents per language, and characters of each, that a model learns from at most.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 64, 4_000
#: Words remembered by a task before it starts afresh.
REMEMBERED = 700_000

_WORDS = re.compile(r"[^\W\d_]+").findall


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of a text."""

    def __init__(self, text: str) -> None:
        self.next: list[dict[str, int]] = [{}]
        self._link, self._length, self._last = [-1], [0], 0
        for letter in text:
            self._extend(letter)
        # Most states have a single arc, which takes far less memory in two lists than in a dictionary.
        single = [len(arcs) == 1 for arcs in self.next]
        self._letter = [next(iter(arcs)) if one else None for arcs, one in zip(self.next, single)]
        self._target = array("i", (next(iter(arcs.values())) if one else 0 for arcs, one in zip(self.next, single)))
        self._branches = {state: arcs for state, (arcs, one) in enumerate(zip(self.next, single)) if not one}
        del self.next, self._link, self._length

    def _state(self, length: int, link: int, arcs: dict[str, int]) -> int:
        self.next.append(arcs)
        self._link.append(link)
        self._length.append(length)
        return len(self.next) - 1

    def _extend(self, letter: str) -> None:
        new = self._state(self._length[self._last] + 1, 0, {})
        at, self._last = self._last, new
        while at >= 0 and letter not in self.next[at]:
            self.next[at][letter] = new
            at = self._link[at]
        if at < 0:
            return
        to = self.next[at][letter]
        if self._length[to] != self._length[at] + 1:  # ``to`` also ends longer substrings: part the shorter ones from it
            shorter = self._state(self._length[at] + 1, self._link[to], dict(self.next[to]))
            self._link[to] = shorter
            while at >= 0 and self.next[at].get(letter) == to:
                self.next[at][letter] = shorter
                at = self._link[at]
            to = shorter
        self._link[new] = to

    def phrases(self, text: str) -> int:
        """How many longest matches cover the text; a letter that never occurs is a phrase of its own."""
        count, state, letters, targets, branches = 0, 0, self._letter, self._target, self._branches
        start = branches.get(0) or {letters[0]: targets[0]}
        for letter in text:
            if letters[state] == letter:
                state = targets[state]
                continue
            to = None if letters[state] else branches[state].get(letter)
            if to is None:
                count += state != 0
                to = start.get(letter, 0)
                count += to == 0
            state = to
        return count + (state != 0)


@dataclass(frozen=True)
class LanguageModel:
    """Languages by name, each with its known text: words in lower case, one per line."""

    known: tuple[tuple[str, str], ...]

    def judge(self) -> Callable[[str], tuple[str | None, float]]:
        """A function from a text to its language and a score from 0 to 1."""
        names = [n for n, _ in self.known]
        automata = [SuffixAutomaton(k) for _, k in self.known]
        places = [math.log(len(k)) for _, k in self.known]
        remembered: dict[str, Sequence[int]] = {}

        def phrases(word: str) -> Sequence[int]:
            if len(remembered) >= REMEMBERED:
                remembered.clear()
            marked = f"\n{word.lower()}\n"
            counts = [a.phrases(marked) for a in automata]
            found = remembered[word] = bytes(counts) if max(counts) < 256 else counts  # bytes take the least memory
            return found

        def run(text: str) -> tuple[str | None, float]:
            words = _WORDS(text)
            if not any(c.isalpha() for w in words for c in w):  # fractions and the like are no letters
                return UNDETERMINED, 0.0
            if not names:
                return None, 0.0
            totals = [sum(c) * p for c, p in zip(zip(*[remembered.get(w) or phrases(w) for w in words]), places)]
            fewest = min(totals)
            return names[totals.index(fewest)], (1 / fewest) / sum(1 / t for t in totals)

        return run


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """A model from a bounded sample of labelled documents.

    Each language gives up to ``documents`` documents, one from each of as many
    equal slices of the ids' hash range, and the first ``characters``
    characters of each. Rows without a text or a language are left out. The
    sample's size doesn't depend on the table's, so the driver can hold it.
    """
    order = F.xxhash64(F.col(id_column))
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    picked = (
        rows.groupBy(F.col(language_column).alias("language"), F.pmod(order, F.lit(documents)).alias("slice"))
        .agg(F.min_by(F.col(id_column), order).alias("id"))
        .collect()
    )
    ids = sorted({r["id"] for r in picked if r["id"] is not None})
    sample = rows.where(F.col(id_column).isin(ids)).select(
        F.col(language_column).alias("language"), F.substring(F.col(text_column), 1, characters).alias("text")
    )
    known: dict[str, set[str]] = {}
    for r in sample.collect():
        known.setdefault(r["language"], set()).update(w.lower() for w in _WORDS(r["text"]))
    return LanguageModel(tuple((k, "\n" + "\n".join(sorted(v)) + "\n") for k, v in sorted(known.items()) if v))


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = False
) -> DataFrame:
    """Language (``lang_pred``) and ``score`` of every document, from its whole text alone.

    A phrase doesn't reach over the end of a word, so each distinct word is cut
    into phrases once and its counts are remembered. The score is the winner's
    share of the languages' inverse weighted phrase counts. Null, empty and letterless
    texts get ``und`` with score 0, other texts null if the model has no language,
    and ties go to the first language by name.
    Repeated rows get the same answer; other columns of ``docs`` play no part.
    ``keep_text`` returns the text as well.
    """
    schema = "lang_pred string, score double"
    return map_texts(docs, id_column, text_column, schema, lambda texts: map(kept(LanguageModel.judge, model), texts), keep_text)
