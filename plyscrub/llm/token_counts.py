"""Count byte-level BPE tokens with finite-state transducers compiled from a tokenizer file.

Two deterministic machines give exactly the tokenizer's counts:

* The splitter reads characters and marks where a piece begins. Its transitions act
  on all of its few states at once, so each chunk of text gives a map from entry
  state to exit state, all chunks run side by side, and a prefix scan over the maps
  yields the state in which each chunk is entered.
* The merger reads the bytes of one piece. Each transition carries the change in the
  number of tokens of the bytes read so far. Its states are made when first reached.

Equal pieces of a slice of text are counted once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .buffers import BYTE_VALUES, characters, map_batches, running, schema_with, span_hash, text_slices

# Character classes. A white-space character is "last" if a visible character follows it.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, SPACE_LAST, BLANK_LAST = range(8)
# States of the splitter: what the open piece is. SHORT and LONG open an apostrophe
# ending such as 's or 're, which takes one or two more letters whatever follows.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
BEGINS = 8  # added to the next state where a piece begins
CHUNK = 512


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point, before its neighbours are looked at."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    spaces = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    table[spaces] = SPACE
    return table


@lru_cache(1)
def splitter() -> np.ndarray:
    """next state (+ BEGINS) by character class (+ 8 for a text's first character) and state."""
    table = np.zeros((16, 8), np.uint8)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT: IN_OTHER, LONG: IN_OTHER}
    for kind in range(8):
        for state in range(8):
            if state in (ONE_MORE, TWO_MORE):
                to = FRESH if state == ONE_MORE else ONE_MORE
            elif kind == SPACE:
                to = IN_SPACE + BEGINS * (state != IN_SPACE)
            elif kind == SPACE_LAST:  # belongs to what follows
                to = AFTER_SPACE + BEGINS
            elif kind == BLANK_LAST:
                to = FRESH + BEGINS
            elif state in (run[kind], AFTER_SPACE):
                to = run[kind]
            else:
                to = {SHORT: ONE_MORE, LONG: TWO_MORE}.get(kind, run[kind]) + BEGINS
            table[kind, state] = to
        table[kind + 8] = table[kind, FRESH]
    return table


def classes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Class of every character given the characters after it; ``first`` marks where texts begin."""
    kind = character_classes()[codes]
    ends = np.append(first[1:], True)
    visible_next = np.append(kind[1:] != SPACE, False) & ~ends
    last = (kind == SPACE) & visible_next
    quote = np.flatnonzero((codes == ord("'")) & ~ends)
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    two = padded[quote + 1] * 0x10000 + np.where(np.append(ends, True)[quote + 1], 0, padded[quote + 2])
    kind[quote[np.isin(padded[quote + 1], [ord(c) for c in "stmd"])]] = SHORT
    kind[quote[np.isin(two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    kind[last] = np.where(codes[last] == 32, SPACE_LAST, BLANK_LAST)
    return kind + first.astype(np.uint8) * np.uint8(8)


def piece_starts(kind: np.ndarray) -> np.ndarray:
    """Which characters begin a piece, from state maps of chunks composed by a prefix scan."""
    table, n = splitter(), len(kind)
    lanes = np.concatenate([kind, np.zeros(-n % CHUNK, np.uint8)]).reshape(-1, CHUNK).T.copy()
    maps = np.tile(np.arange(8, dtype=np.uint8), (lanes.shape[1], 1))
    for step in lanes:  # all chunks and all entry states side by side
        maps = table[step[:, None], maps] & 7
    reach = 1
    while reach < len(maps):  # maps[k] comes to span all chunks up to k
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    found = np.empty(lanes.shape, bool)
    for k, step in enumerate(lanes):
        to = table[step, state]
        found[k] = to >= BEGINS
        state = to & 7
    return found.T.ravel()[:n]


class Merger:
    """Transducer from the bytes of a piece to its number of BPE tokens.

    The last token of every prefix of a piece is known: it is the one token that ends
    there and may stand after the last token of the bytes before it. A state holds
    what later bytes can still need: for every start from which a token may still be
    growing, its bytes so far, the last token before it, and how many tokens the whole
    prefix has more than the part before that start.
    """

    def __init__(self, pairs: list[tuple[bytes, bytes]], limit: int = 200_000):
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in pairs}
        self.tokens = {t for t in self.tokens if self.merged(t) == [t]}
        self.grows = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.states, self.pairs = {}, {}
        self.start = self.state(((b"", None, 0),))

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a short string, merging the pair of lowest rank first."""
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: bytes | None, token: bytes) -> bool:
        if before is None:
            return True
        if (before, token) not in self.pairs:
            self.pairs[before, token] = self.merged(before + token) == [before, token]
        return self.pairs[before, token]

    def state(self, growing: tuple) -> "State":
        if growing not in self.states:
            self.states[growing] = State(self, growing)
        return self.states[growing]

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.limit:
            self.clear()
        state, n = self.start, 0
        for byte in piece:
            state, more = state[byte]
            n += more
        return n


class State(dict):
    """Transitions made so far: byte -> (next state, change in the number of tokens)."""

    __slots__ = ("machine", "growing")

    def __init__(self, machine: Merger, growing: tuple):
        self.machine, self.growing = machine, growing

    def __missing__(self, byte: int):
        machine, byte_ = self.machine, bytes([byte])
        longer = [(part + byte_, before, ahead) for part, before, ahead in self.growing]
        last, more = next((part, 1 - ahead) for part, before, ahead in longer
                          if part in machine.tokens and machine.follows(before, part))
        growing = tuple((part, before, ahead + more) for part, before, ahead in longer if part in machine.grows)
        self[byte] = machine.state((*growing, (b"", last, 0))), more
        return self[byte]


def byte_characters() -> dict[str, int]:
    """The characters by which tokenizer files write bytes: visible Latin-1 ones stand for
    themselves, the others for code points from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in a byte-level BPE ``.json`` file does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = byte_characters()
        plain = lambda token: bytes(to_byte[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merger = Merger([(plain(a), plain(b)) for a, b in merges])
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.known: dict[int, int] = {}

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a slice."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        specials = [(a, a + len(s)) for s in self.special for a in self._places(raw, s, offsets)]
        codes, at, _ = characters(data, offsets)
        first = np.zeros(len(codes) + 1, bool)
        first[np.searchsorted(at, [*offsets, *(x for s in specials for x in s)])] = True
        start = at[:-1][piece_starts(classes(codes, first[:-1]))]
        stop = np.append(start[1:], len(raw))
        hashes, where, back = np.unique(span_hash(running(BYTE_VALUES[data]), start, stop),
                                        return_index=True, return_inverse=True)
        if len(self.known) > 400_000:
            self.known.clear()
        known, found = self.known, np.empty(len(hashes), np.int64)
        for k, (key, a, b) in enumerate(zip(hashes.tolist(), start[where].tolist(), stop[where].tolist())):
            n = known.get(key)
            if n is None:
                n = known[key] = self.merger.count(raw[a:b])
            found[k] = n
        each = found[back]
        for a, b in specials:
            inside = slice(*np.searchsorted(start, [a, b]))
            each[inside] = 0
            each[inside.start] = 1
        sums = np.concatenate([[0], np.cumsum(each)])
        return np.diff(sums[np.searchsorted(start, offsets)])

    @staticmethod
    def _places(raw: bytes, special: bytes, offsets: np.ndarray):
        """Where a special string stands inside one text, from left to right."""
        at = raw.find(special)
        while at >= 0:
            whole = np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(special), "left")
            if whole:
                yield at
            at = raw.find(special, at + (len(special) if whole else 1))


@lru_cache(2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the number of tokens of ``text`` without added special tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library,
    read once on the driver. A special string inside a text is one token, as in that
    library. Null and empty texts have no tokens. A column ``n_tokens`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("n_tokens")
    names = docs.columns

    def count(batches):
        counter = _counter(definition.value)
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counter.counts(data, offsets))],
                                                 [*names, "n_tokens"])

    return map_batches(docs, count, schema_with(docs, "n_tokens long"))


def token_count_report(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return with_token_counts(docs, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
