"""Encode and decode text with a merge-type SentencePiece vocabulary.

A merge-type encoder joins the best-scored neighbouring symbols until no join
is left. The same result follows without a queue of merges: a token sequence
is the encoder's output exactly when every two neighbours, joined and merged
anew, come apart into the same two tokens. So the encoder walks through the
text taking the longest piece that is compatible with the token before it, and
steps back when it gets stuck. A position that it stepped back from can lie on
no valid path, so a bit per position keeps every position from being tried twice.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import ahocorasick
from pyspark.sql import DataFrame

from changeaudit.llm.batches import kept, map_texts

#: What a vocabulary file writes for a space.
SPACE = "▁"
#: Words and token pairs remembered by a task before it starts afresh.
REMEMBERED = 700_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in the order of their ids; ``kinds`` tells what each is: text, a single byte or neither."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[str, ...]
    begin: int
    end: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())

        def kind(i: int) -> str:
            if model.is_byte(i):
                return "byte"
            return "none" if model.is_control(i) or model.is_unknown(i) else "text"

        return cls(
            tuple(map(model.id_to_piece, ids)),
            tuple(map(model.get_score, ids)),
            tuple(map(kind, ids)),
            model.bos_id(),
            model.eos_id(),
        )


class PieceCodec:
    """Encoder and decoder for one vocabulary whose pieces have spaces only at their start."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ids = {p: i for i, (p, k) in enumerate(zip(vocabulary.pieces, vocabulary.kinds)) if k == "text"}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span several words")
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(vocabulary.pieces, vocabulary.kinds)) if k == "byte"}
        self.automaton = ahocorasick.Automaton()
        #: The two pieces whose joining gave each longer piece.
        self.halves: dict[int, tuple[int, int]] = {}
        #: Pieces that don't score below their halves, so that scores don't tell when they are joined.
        self.irregular: set[int] = set()
        for piece, i in self.ids.items():
            parts, halves = self.merge(piece)
            if parts == [piece]:  # other pieces never come out of merging
                self.automaton.add_word(piece, (len(piece), i))
            if halves:
                self.halves[i] = left, right = self.ids[halves[0]], self.ids[halves[1]]
                if any(j in self.irregular or j in self.halves and vocabulary.scores[j] <= vocabulary.scores[i] for j in (left, right)):
                    self.irregular.add(i)
        self.irregular |= {i for p, i in self.ids.items() if len(p) > 1 and not p.strip(SPACE)}  # runs of spaces score alike
        self.automaton.make_automaton()
        #: The longest piece that each piece starts with, itself aside.
        self.shorter: dict[int, int | None] = {}
        for piece, (_, i) in self.automaton.items():
            prefixes = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[i] = next((self.ids[x] for x in prefixes if x in self.automaton), None)
        self.characters = {p for p in self.ids if len(p) == 1}
        # A word comes with the spaces before it; a line break that isn't in the vocabulary joins with nothing.
        apart = SPACE if "\n" in self.characters else f"{SPACE}\n"
        self.find_words = re.compile(f"{SPACE}+[^{apart}]*|[^{apart}]+|\n+").findall
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The encoder's definition, for short texts: the parts left over and the pair joined last.

        The best-scored pair is joined first, the leftmost of equals, until no
        two neighbours form a piece.
        """
        parts, last, scores, ids = list(text), None, self.vocabulary.scores, self.ids
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or scores[i] > best):
                    best, at = scores[i], k
            if best is None:
                return parts, last
            last = parts[at], parts[at + 1]
            parts[at : at + 2] = ["".join(last)]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is merged anew."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the joins next to the border, latest first, looking for a join across it that would have come earlier."""
        pieces, scores, halves = self.vocabulary.pieces, self.vocabulary.scores, self.halves
        whole = [pieces[left], pieces[right]]
        if left in self.irregular or right in self.irregular:
            return self.merge("".join(whole))[0] == whole
        next_join = float("-inf")
        while True:
            across = self.ids.get(pieces[left] + pieces[right])
            if across is not None and scores[across] > next_join:
                return False
            if across is not None and scores[across] == next_join:  # the leftmost of equal pairs goes first
                return self.merge("".join(whole))[0] == whole
            if left in halves and (right not in halves or scores[left] < scores[right]):
                next_join, left = scores[left], halves[left][1]
            elif right in halves:
                next_join, right = scores[right], halves[right][0]
            else:
                return True

    def encode_known(self, text: str) -> list[int]:
        """Token ids of a text all of whose characters are pieces."""
        pieces, pairs, shorter = self.vocabulary.pieces, self.pairs, self.shorter
        longest = [0] * len(text)  # the longest piece that starts at each position
        for last, (length, token) in self.automaton.iter(text):
            longest[last + 1 - length] = token
        failed, at, path = 0, 0, []
        token = longest[0]
        while True:
            to = at + len(pieces[token])
            if not failed >> to & 1 and (not path or pairs.get((path[-1], token)) or self.compatible(path[-1], token)):
                path.append(token)
                if to == len(text):
                    return path
                at, token = to, longest[to]
                continue
            while (token := shorter[token]) is None:
                failed |= 1 << at
                token = path.pop()
                at -= len(pieces[token])

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a word with the spaces before it; characters outside the vocabulary become bytes."""
        out: list[int] = []
        for known, part in self._by_coverage(word):
            out += self.encode_known(part) if known else [self.bytes[b] for b in part.encode()]
        return out

    def _by_coverage(self, word: str) -> list[tuple[bool, str]]:
        if self.characters.issuperset(word):
            return [(True, word)]
        runs: list[tuple[bool, str]] = []
        start = 0
        for k in range(1, len(word) + 1):
            if k == len(word) or (word[k] in self.ids) != (word[start] in self.ids):
                runs.append((word[start] in self.ids, word[start:k]))
                start = k
        return runs

    def encode(self, text: str) -> array:
        """Ids of the whole text between the begin and the end id, as unsigned 32-bit numbers.

        The vocabulary has no piece that reaches over the start of a word, so
        words are encoded on their own and each distinct one only once.
        """
        out = array("I", [self.vocabulary.begin])
        if text:
            words = self.words
            found = self.find_words(SPACE + text.replace(" ", SPACE))
            for word in {w for w in found if w not in words}:
                if len(words) >= REMEMBERED:
                    words.clear()
                words[word] = array("I", self.encode_word(word)).tobytes()
            try:
                out.frombytes(b"".join([words[w] for w in found]))
            except KeyError:  # the memory was cleared halfway
                for w in found:
                    out.frombytes(words.get(w) or array("I", self.encode_word(w)).tobytes())
        out.append(self.vocabulary.end)
        return out

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id stands for in the decoded text, in UTF-8."""
        v = self.vocabulary

        def surface(piece: str, kind: str) -> bytes:
            if kind == "byte":
                return bytes([int(piece[3:5], 16)])
            return piece.replace(SPACE, " ").encode() if kind == "text" else b""

        return [surface(p, k) for p, k in zip(v.pieces, v.kinds)]

    def decode(self, ids: array) -> bytes:
        """The UTF-8 text of a sequence of ids without the space that encoding puts first."""
        return b"".join(map(self.surfaces.__getitem__, ids)).removeprefix(b" ")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids (``ids``, with begin and end id) and the text decoded from them (``decoded``) per document.

    Null counts as the empty text, which has the begin and end id alone.
    Repeated rows give repeated results; other columns of ``docs`` play no part.
    """

    def encoded(texts: list[str]) -> Iterator[tuple]:
        codec = kept(PieceCodec, vocabulary)
        for text in texts:
            ids = codec.encode(text)
            yield ids, codec.decode(ids).decode()

    return map_texts(docs, id_column, text_column, "ids array<long>, decoded string", encoded)


def token_digests(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count and digests per document, computed next to the encoder so that no token leaves its task.

    ``n_tokens`` counts all ids, ``ids_sha256`` digests them as little-endian
    32-bit numbers and ``decoded_sha256`` the text decoded from them. Nulls,
    empty texts and repeated rows are treated as in :func:`encode_documents`.
    """

    def digests(texts: list[str]) -> Iterator[tuple]:
        codec = kept(PieceCodec, vocabulary)
        for text in texts:
            ids = codec.encode(text)
            yield len(ids), sha256(ids).hexdigest(), sha256(codec.decode(ids)).hexdigest()

    return map_texts(docs, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
