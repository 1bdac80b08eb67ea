"""Count the tokens of documents under a unigram vocabulary, sharing work between words with a common start.

Under a unigram vocabulary a word is cut into the pieces whose probabilities
multiply to the most. The best score of a word's first n letters doesn't depend
on the letters after them, so all words that start alike share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeaudit.llm.batches import kept, map_texts
from changeaudit.llm.pieces import SPACE, Vocabulary

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 700_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with the logarithm of their probability, and that of a byte outside all pieces."""

    pieces: tuple[tuple[str, float], ...]
    byte: float

    @classmethod
    def from_ranks(cls, vocabulary: Vocabulary) -> UnigramVocabulary:
        """Probabilities by Zipf's law: a piece is as likely as its place among the scores, inverted."""
        texts = [(s, p) for p, s, k in zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds) if k == "text"]
        ranked = [p for _, p in sorted(texts, key=lambda x: (-x[0], x[1]))]
        total = math.log(sum(1 / r for r in range(1, len(ranked) + 2)))
        return cls(tuple((p, -math.log(r) - total) for r, p in enumerate(ranked, 1)), -math.log(len(ranked) + 1) - total)


class WordCounter:
    """Token counts of words, remembered per distinct word."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self.scores = dict(vocabulary.pieces)
        self.byte = vocabulary.byte
        self.longest = max(map(len, self.scores), default=1)
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count the tokens of distinct words.

        Sorted words are the leaves of their trie in depth-first order, so the
        path to the last word, a score and a count for each of its letters, is
        all of the trie that is needed at a time.
        """
        last, path = "", [(0.0, 0)]
        for plain in sorted(words):
            word = SPACE + plain
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._best(word, end, path))
            self.counts[plain] = -path[-1][1]
            last = word

    def _best(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score, then fewest tokens (counted down), of the first ``end`` letters."""
        size = len(word[end - 1].encode())
        score, tokens = path[end - 1]
        best = (score + size * self.byte, tokens - size)
        for start in range(max(0, end - self.longest), end):
            piece = self.scores.get(word[start:end])
            if piece is not None:
                score, tokens = path[start]
                best = max(best, (score + piece, tokens - 1))
        return best

    def count(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Words and tokens of each text; words end at white space and carry a mark for the space before them."""
        split = [text.split() for text in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        self.learn({w for words in split for w in words if w not in self.counts})
        for words in split:
            yield len(words), sum([self.counts[w] for w in words])


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words (``n_words``) and tokens (``n_tokens``) of every document's whole text.

    White space separates words and makes no tokens; a character outside the
    vocabulary counts as its bytes. Null, empty and white-space-only texts have
    0 of both. Repeated rows give repeated results; other columns of ``docs``
    play no part.
    """
    return map_texts(
        docs, id_column, text_column, "n_words long, n_tokens long", lambda texts: kept(WordCounter, vocabulary).count(texts)
    )
