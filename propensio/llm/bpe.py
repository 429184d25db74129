"""Byte-pair encoding by an automaton over tokens.

The automaton starts with one state in which every symbol may follow. Each merge (a, b) -> ab then adds a
gadget: after a, the arc labelled b goes, and wherever a may be read, ab may be read too and leads where b led.
When all merges are in, exactly one path spells any word, and the labels of its arcs are the word's tokens.
A state is known by the token that leads to it. It shares its arcs with the state that the token's right part
led to when the merge came, so a merge stores one removed arc only, with the time it went.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words or arcs remembered in a Python worker; beyond it the memory starts anew.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, of: Callable):
        super().__init__()
        self.of = of

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        out = self[key] = self.of(key)
        return out


class MergeAutomaton:
    """Tokens of a word by table-driven transitions; ``end`` marks the last symbol of a word."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], end: str = ""):
        self.vocab, self.end = vocab, end
        self.removed: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        made = {a + b for a, b in merges}
        self.tokens = {t: i for t, i in vocab.items() if t not in made}
        for time, (a, b) in enumerate(merges):
            left, right, whole = self.tokens.get(a), self.tokens.get(b), vocab[a + b]
            if left is not None and right is not None and whole not in self.parts and self._follows(left, right):
                self.removed[left, right] = time
                self.parts[whole] = left, right, time
                self.tokens[a + b] = whole
        self.longest = max(map(len, self.tokens), default=0)
        self.arcs = Remembered(lambda pair: self._follows(pair >> 32, pair & 0xFFFFFFFF))

    def _follows(self, state: int, token: int) -> bool:
        """Whether the state that token ``state`` leads to has an arc labelled ``token``."""
        now = len(self.removed) + len(self.vocab)
        while True:
            at, until = state, now
            while True:
                if self.removed.get((at, token), until) < until:
                    return False
                if at not in self.parts:
                    break
                _, at, born = self.parts[at]
                until = min(until, born)
            if token not in self.parts:
                return True
            # a merged token may be read wherever its left part could be when the merge was in
            token, _, now = self.parts[token]
            now += 1

    def encode(self, word: str) -> list[int]:
        """Token ids of a word of known symbols."""
        n, tokens, arcs, longest = len(word), self.tokens, self.arcs, self.longest
        path: list[int] = []
        taken: list[tuple[int, int]] = []
        at, last, size = 0, -1, min(n, longest)
        # the longest arc first; as one path alone spells each prefix, no place is reached twice
        while True:
            while size:
                stop = at + size
                token = tokens.get(word[at:stop] if stop < n else word[at:] + self.end)
                if token is not None and (last < 0 or arcs[last << 32 | token]):
                    break
                size -= 1
            if size:
                path.append(token)
                if stop == n:
                    return path
                taken.append((at, size))
                at, last, size = stop, token, min(n - stop, longest)
            elif taken:
                at, size = taken.pop()
                path.pop()
                last, size = path[-1] if path else -1, size - 1
            else:
                raise ValueError(f"no path spells {word[:50]!r}")


class WordTokenizer:
    """A byte-level vocabulary with word ends, read from a tokenizer file: lower case, white space dropped.

    White space never belongs to a token, so texts are cut there first and the tokens of each piece are
    remembered; the split pattern of the file runs on new pieces only.
    """

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.pieces = Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        # letters stand for themselves
        if piece.isascii() and piece.isalpha():
            return array("i", self.automaton.encode(piece)).tobytes()
        spelled = (w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode())) for w in self.words.findall(piece))
        return array("i", [t for w in spelled for t in self.automaton.encode(w)]).tobytes()

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split() also cuts at the separators 1c to 1f, which are ordinary symbols here
        pieces = regex.split(r"[^\S\x1c-\x1f]+", text) if regex.search(r"[\x1c-\x1f]", text) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        parts = self.marks.split(text) if self.marks and "<|" in text else [text]
        return np.frombuffer(
            b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)), np.int32
        )


@functools.lru_cache(1)
def tokenizer(definition: str) -> WordTokenizer:
    """The compiled tokenizer, kept by each Python worker from one task to the next."""
    return WordTokenizer(definition)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids array<int>) of every whole text; null and empty texts have no ids.

    ``tokenizer_file`` is read where the job is started and its contents travel with the tasks. The text
    forms of special tokens are encoded as those tokens. One row comes out for each that goes in.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(definition.value)
        for batch in batches:
            ids = [own.encode(t.as_py() or "") for t in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text): the labels of the ids, joined by spaces, as the file names no decoder.

    Ids that the file doesn't know have no label and are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = json.load(file)
    known = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition["added_tokens"]}
    by_id = {i: label for label, i in known.items()}
    # one constant, cut once when the query is planned: labels hold no line feeds
    labels = F.split(F.lit("\n".join(by_id.get(i, "") for i in range(max(by_id) + 1))), "\n")
    text = F.array_join(F.transform("ids", lambda i: F.get(labels, i)), " ")
    return encoded.select("doc_id", "ids", text.alias("text"))
