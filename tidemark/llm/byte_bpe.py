"""Byte-level BPE: texts to token ids and back, by a rank file.

The merges are compiled, as far as texts need them, into a finite-state transducer.  A state holds
the bytes read since the last emitted token and the last token before each of them; a byte leads to
the next state and to the tokens that no later byte can change.  Each step is worked out when it is
first taken and looked up afterwards.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_texts, each_batch, int_lists, key_type, keyed, per_worker, small_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Limits of one worker's tables; a table that is full is emptied and fills again.
STATES, PAIRS, PIECES, PIECE_LENGTH = 200_000, 400_000, 500_000, 64

# A rank above all others, for parts that no merge joins.
NEVER = 1 << 60
BYTES = [bytes([b]) for b in range(256)]


def tokenizer_path(folder: str | None, name: str) -> str:
    """The file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names in this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64, a space and the rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token at the place of its rank."""
    table = np.full(max(ranks.values()) + 1, None, object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class State(dict):
    """Steps by byte: the tokens emitted and the next state.

    ``lasts[i]`` is the token that ends after ``i`` pending bytes, and ``open`` holds the positions from
    which the pending bytes may still grow to a token.  ``rest`` is what is left to emit if the piece ends.
    """

    __slots__ = ("pending", "lasts", "open", "rest")


class MergeTransducer:
    """Encodes pieces of text as byte-pair merging by rank does, reading each byte once.

    Every token of several bytes must be the join of two tokens of lower rank, as in all trained rank files.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # The token that some bytes are, if any, for all bytes that begin a longer token; and those that only end one.
        self.growing = {token[:i]: ranks.get(token[:i]) for token in ranks for i in range(1, len(token))}
        self.whole = {token: rank for token, rank in ranks.items() if token not in self.growing}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.restart()

    def restart(self) -> None:
        for state in getattr(self, "states", {}).values():
            state.clear()  # states refer to each other; without this they would wait for the cycle collector
        self.states: dict[tuple[int | None, bytes], State] = {}
        self.start = self.state(b"", (None,), (0,))

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that merging joins last to make a token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """The parts that stand at the left (0) or right (1) end of a token while it is merged, from its byte to the
        whole, each with the rank of the merge that ends it."""
        if (known := self.edges[side].get(token)) is None:
            part = self.tokens[token]
            below = self.edge(self.ranks[self.halves(part)[side]], side) if len(part) > 1 else ()
            known = self.edges[side][token] = (*below[:-1], *((p, token) for p, _ in below[-1:]), (part, NEVER))
        return known

    def follows(self, before: int, token: int) -> bool:
        """Whether merging leaves ``token`` whole and apart when it comes after ``before``.

        Merges happen in the order of their ranks, and from left to right among equal ones.  So the parts at
        both sides of the border are gone through in that order, until two of them would be joined first.
        """
        left, right = iter(self.edge(before, 1)), iter(self.edge(token, 0))
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            joined = self.ranks.get(a + b, NEVER)
            if joined < a_ends and joined <= b_ends and joined != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def tokens_to(self, lasts: tuple, end: int) -> tuple[int, ...]:
        """The tokens from the last emitted one to ``end``."""
        found = []
        while end:
            found.append(lasts[end])
            end -= self.sizes[lasts[end]]
        return tuple(reversed(found))

    def state(self, pending: bytes, lasts: tuple, open_: tuple) -> State:
        if (found := self.states.get((lasts[0], pending))) is None:
            found = self.states[lasts[0], pending] = State()
            found.pending, found.lasts, found.open, found.rest = pending, lasts, open_, None
        return found

    def step(self, state: State, byte: int) -> tuple[tuple[int, ...], State]:
        """Work out one step and keep it."""
        pending, lasts, pairs = state.pending + BYTES[byte], state.lasts, self.pairs
        last, still = None, []
        for i in state.open:
            end = pending[i:]
            if end in self.growing:
                still.append(i)
                token = self.growing[end]
            else:
                token = self.whole.get(end)
            if last is None and token is not None:
                if (before := lasts[i]) is None:
                    last = token
                else:
                    if (apart := pairs.get((before, token))) is None:
                        if len(pairs) >= PAIRS:
                            pairs.clear()
                        apart = pairs[before, token] = self.follows(before, token)
                    if apart:
                        last = token
        lasts += (last,)
        end = len(pending)
        # Any later token starts at an open position or at the end; the tokens on the way to all of them are final.
        cut, sizes = end, self.sizes
        for i in still:
            while cut != i:
                if cut > i:
                    cut -= sizes[lasts[cut]]
                else:
                    i -= sizes[lasts[i]]
            if not cut:
                break
        still.append(end)
        if cut:
            found = self.tokens_to(lasts, cut), self.state(pending[cut:], lasts[cut:], tuple([i - cut for i in still]))
        else:
            found = (), self.state(pending, lasts, tuple(still))
        state[byte] = found
        return found

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece of the split pattern; a piece that is a token is that token."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        if len(self.states) > STATES:
            self.restart()
        ids: list[int] = []
        state = self.start
        for byte in piece:
            emitted, state = state.get(byte) or self.step(state, byte)
            if emitted:
                ids += emitted
        if state.rest is None:
            state.rest = self.tokens_to(state.lasts, len(state.pending))
        return (*ids, *state.rest)


class Encoder(dict):
    """Token ids by piece of text, filled as pieces are met.

    At half of ``PIECES`` the table becomes the older one and a new one begins, which takes over the pieces
    that are met again; so frequent pieces are never forgotten.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(SPLIT).findall
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if (ids := self.older.get(piece)) is None:
            ids = self.transducer.encode(piece.encode())
        if len(piece) <= PIECE_LENGTH:
            if 2 * len(self) >= PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))


def decode_stream(ids: np.ndarray, tokens: np.ndarray, step: int = 4096) -> Iterator[str]:
    """Text of token ids in parts; a character whose bytes lie in two tokens comes when it is complete.

    ``tokens`` holds the bytes of each token at its rank.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for i in range(0, len(ids), step):
        yield machine.decode(b"".join(tokens[ids[i:i + step]].tolist()))
    yield machine.decode(b"", final=True)


def _encoder(folder: str | None, name: str) -> Encoder:
    path = tokenizer_path(folder, name)
    # The tables hold a million small objects that the cycle collector would walk through again and again.
    gc.set_threshold(200_000, 20, 20)
    return per_worker(f"byte-bpe {path}", lambda: Encoder(read_ranks(path)))


def _encode(batch: pa.RecordBatch, folder: str | None, name: str) -> dict:
    encoder = _encoder(folder, name)
    return {"ids": int_lists(map(encoder.encode, as_texts(batch.column("value"))))}


def _decode(batch: pa.RecordBatch, folder: str | None, name: str) -> dict:
    tokens = per_worker(f"byte-bpe tokens {tokenizer_path(folder, name)}", lambda: token_table(read_ranks(tokenizer_path(folder, name))))
    column = batch.column("ids")
    lists = (column.slice(i, 1).flatten().to_numpy(zero_copy_only=False) for i in range(len(column)))
    return {"ids": column, "text": pa.array(["".join(decode_stream(ids, tokens)) for ids in lists], pa.string())}


def encode_texts(documents: DataFrame, *, key: str = "doc_id", text: str = "text", folder: str | None = None,
                 ranks: str = RANK_FILE) -> DataFrame:
    """``key, ids``: the token ids of each whole text, without special tokens.  Null and empty texts have none."""
    small_batches(documents.sparkSession)
    return (keyed(documents, key, text).mapInArrow(each_batch(_encode, folder, ranks), f"key {key_type(documents, key)}, ids array<int>")
            .withColumnRenamed("key", key))


def decode_ids(encoded: DataFrame, *, key: str = "doc_id", ids: str = "ids", folder: str | None = None,
               ranks: str = RANK_FILE) -> DataFrame:
    """``key, ids, text``: the text that each row's token ids stand for.  Null counts as no ids."""
    small_batches(encoded.sparkSession)
    return (encoded.select(F.col(f"`{key}`").alias("key"), F.col(f"`{ids}`").alias("ids"))
            .mapInArrow(each_batch(_decode, folder, ranks), f"key {key_type(encoded, key)}, ids array<int>, text string")
            .withColumnRenamed("key", key))
