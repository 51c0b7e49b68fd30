"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut every text; a token-byte incidence matrix says which bytes each token
covers. The product of the first matrix with the second one's transpose has an entry for each
pair of tokens that share bytes: a link. Where both tokenizers have a token's end, a group ends;
the products of the token-group matrices pair all tokens of a group.

Neither tokenizer merges anything across a blank that follows another character, so texts are cut
there, each distinct stretch is aligned once, and texts are put together from stretches.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import arrow_text as at
from leadflow.llm.vocabulary import Known, PlainWords, byte_characters, joined, lists

#: White space in UTF-8 as numbers, by its number of bytes.
WHITE = {size: [int.from_bytes(c.encode()) for c in map(chr, range(0x3001))
                if len(c.encode()) == size and regex.match(r"[\s\x1c-\x1f\x85]", c)] for size in (1, 2, 3)}
#: New stretches that are aligned together; bounds the memory for their bytes.
AT_ONCE = 8192
#: Stretches in a text for tokenizer B; it takes longer for each in long texts.
JOINED = 32
#: Text and tokens that a task works on at once.
SLICE_BYTES = 1 << 19
SLICE_TOKENS = 1 << 18
#: Stretches that a task remembers.
STRETCHES = 1 << 18
#: More than any vocabulary has; a pair of ids is one number, first * PAIR + second.
PAIR = 1 << 31
#: Pairs that every executor gets at once, the most frequent ones; rarer ones are joined.
MOST_PAIRS = 2_000_000

#: Aligned rows are wide; Spark hands them to Python in batches of this size, which both sides keep in memory.
BATCH_BYTES = "8m"

ALIGNED = ("row bigint, doc_id bigint, a_ids array<int>, b_ids array<int>, "
           "n_linked array<int>, joined array<boolean>")


# --- sparse matrices in compressed rows: ``starts`` of each row's entries, and their columns ---

def row_sizes(a_starts: np.ndarray, a_cols: np.ndarray, b_starts: np.ndarray) -> np.ndarray:
    """Entries that each row of the product A x B gets before equal ones are merged."""
    return np.diff(at.starts(np.diff(b_starts)[a_cols])[a_starts])


def multiply(a_starts: np.ndarray, a_cols: np.ndarray, b_starts: np.ndarray, b_cols: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """The product A x B of 0/1 matrices, row by row: each row of A joins the rows of B that its columns name.

    Returns the starts of the product's rows and their distinct columns, ascending.
    """
    taken = np.diff(b_starts)[a_cols]
    begin = at.starts(taken)
    cols = b_cols[np.arange(begin[-1]) + np.repeat(b_starts[a_cols] - begin[:-1], taken)]
    rows = np.repeat(np.arange(len(a_starts) - 1), row_sizes(a_starts, a_cols, b_starts))
    if len(cols) > 1 and ((rows[1:] == rows[:-1]) & (cols[1:] < cols[:-1])).any():
        order = np.lexsort((cols, rows))
        rows, cols = rows[order], cols[order]
    new = np.ones(len(cols), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (cols[1:] != cols[:-1])
    return at.starts(np.bincount(rows[new], minlength=len(a_starts) - 1)), cols[new]


def transposed(starts: np.ndarray, cols: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The matrix with rows and columns exchanged."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return at.starts(np.bincount(cols, minlength=width)), rows[np.argsort(cols, kind="stable")]


def link_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two lists of tokens that cover the same bytes, given each token's number of bytes.

    Returns the starts of each A token's links, the B tokens linked, and each A token's group.
    """
    a_starts, b_starts = at.starts(a_sizes), at.starts(b_sizes)
    every_byte = np.arange(a_starts[-1], dtype=np.int32)
    starts, cols = multiply(a_starts, every_byte, *transposed(b_starts, every_byte, len(every_byte)))
    common = np.intersect1d(a_starts[1:], b_starts[1:], assume_unique=True)
    return starts, cols, np.searchsorted(common, a_starts[:-1], side="right")


# --- tokenizers ---

def _piece_bytes(piece: str) -> bytes:
    if regex.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentence-piece model (B), and remembers stretches."""

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task encodes on its own core only
        self.a = Tokenizer.from_str(spec)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet, added = byte_characters(), self.a.get_added_tokens_decoder()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [n.encode() if i in added else bytes(alphabet[c] for c in n) for i, n in enumerate(names)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [_piece_bytes(p) for p in pieces]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.a_table, self.b_table = (pa.array(t, pa.binary()) for t in (self.a_bytes, self.b_bytes))
        # Stretches are encoded after a line feed, which has to stay apart from what follows it.
        self.line_feed = self.b.encode("\n")
        self.apart = not any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)
        self.plain = PlainWords(self.a, " ")
        self.known = Known(self._align_all(pa.array([], pa.string())), STRETCHES)

    def _encode_a(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([e.ids for e in self.a.encode_batch_fast(strings, add_special_tokens=False)])

    def _encode_b(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.apart:  # whole texts, each with its leading space
            return _flat(self.b.encode([s[1:] for s in strings], num_threads=1))
        skip = len(self.line_feed)
        return _flat([ids[skip:] for ids in self.b.encode(["\n" + s for s in strings], num_threads=1)])

    def _encode_b_joined(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_b`` with many strings in a text, if tokenizer B keeps all of them byte by byte."""
        edges = pa.array([*range(0, len(strings), JOINED), len(strings)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(edges, strings), "\n").to_pylist()
        skip = len(self.line_feed) - 1
        ids, _ = _flat([i[skip:] for i in self.b.encode(["\n" + t for t in texts], num_threads=1)])
        # Before each string is a line feed's token.
        last = np.searchsorted(np.cumsum(self.b_sizes[ids]), np.cumsum(at.lengths(strings) + 1))
        keep = np.ones(len(ids) + 2, bool)
        keep[np.append(0, last[:-1] + 1)] = False
        return ids[keep[:len(ids)]], np.diff(last, prepend=-1) - 1

    def _encode(self, strings: pa.Array) -> tuple[pa.ListArray, pa.ListArray, pa.Array]:
        """Each string's ids by both tokenizers, and whether both keep it byte by byte; if not, it has no ids."""
        a, text = self.plain.encode_all(strings, self._encode_a), joined(strings.cast(pa.binary()), b"")
        if self.apart and len(strings):
            b, n_b = self._encode_b_joined(strings)
            if text == joined(self.a_table.take(a.values), b"") == joined(self.b_table.take(pa.array(b)), b""):
                return a, lists(n_b, b), pa.array(np.ones(len(strings), bool))
        b = lists(*self._encode_b(strings.to_pylist())[::-1])
        kept = pc.and_(*(pc.equal(_texts(table, ids), strings.cast(pa.binary())) for table, ids in (
            (self.a_table, a), (self.b_table, b))))
        none = pa.scalar([], a.type)
        return pc.if_else(kept, a, none), pc.if_else(kept, b, none), kept

    def _align(self, strings: pa.Array) -> list[pa.Array]:
        """For each string: its A ids, their links (times two, plus one if the token joins the one before), its B ids,
        and whether both tokenizers keep it byte by byte."""
        a, b, kept = self._encode(strings)
        starts, _, group = link_tokens(self.a_sizes[a.values.to_numpy()], self.b_sizes[b.values.to_numpy()])
        linked = 2 * np.diff(starts).astype(np.int32)
        linked[1:] += group[1:] == group[:-1]
        return [a, pa.ListArray.from_arrays(a.offsets, pa.array(linked)), b, kept]

    def _align_all(self, strings: pa.Array) -> list[pa.Array]:
        parts = [self._align(strings.slice(i, AT_ONCE)) for i in range(0, max(1, len(strings)), AT_ONCE)]
        return [pa.concat_arrays(c) for c in zip(*parts)]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The stretches of texts that aren't empty, with a space before each text, and where each text's start.

        A stretch starts at a space or line feed after another character; further white space stays with what follows it.
        """
        spaced = pc.binary_join_element_wise("", texts, " ")
        data, begin = np.frombuffer(joined(spaced).as_buffer(), np.uint8), at.starts(at.lengths(spaced))
        first = np.zeros(len(data), bool)
        first[begin[:-1]] = True
        if self.apart and len(data):
            blank = np.flatnonzero((data == 32) | (data == 10))
            before = sum(data.take(blank - k, mode="wrap").astype(np.int32) << 8 * (k - 1) for k in WHITE)
            white = [np.isin(before & (1 << 8 * size) - 1, codes) for size, codes in WHITE.items()]
            first[blank[~np.any(white, axis=0)]] = True
        cut = np.flatnonzero(first)
        offsets = np.append(cut, len(data)).astype(np.int32)
        stretches = pa.StringArray.from_buffers(len(cut), pa.py_buffer(offsets), pa.py_buffer(data))
        return stretches, np.searchsorted(cut, begin)

    def align(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, ...]:
        """All texts' tokens one after another: A ids, B ids, links of each A token, joins; and the texts' starts
        among the A ids and among the B ids. Texts without tokens have none of them."""
        texts = pa.array(texts, pa.string())
        full = at.lengths(texts) > 0
        stretches, begin = self._cut(texts.filter(pa.array(full)))
        codes = stretches.dictionary_encode()
        order = self.known.places(codes.dictionary, self._align_all)[codes.indices.to_numpy()]
        a, linked, b, kept = self.known.columns
        lost = at.per_text(~kept.to_numpy(zero_copy_only=False)[order], begin) > 0
        order = pa.array(order[np.repeat(~lost, np.diff(begin))])
        counts = np.zeros(len(texts), np.int64)
        counts[full] = np.where(lost, 0, np.diff(begin))
        a, linked, b = (c.take(order) for c in (a, linked, b))
        begin, linked = at.starts(counts), linked.values.to_numpy()
        return (a.values.to_numpy(), b.values.to_numpy(), linked >> 1, linked & 1 > 0,
                a.offsets.to_numpy()[begin], b.offsets.to_numpy()[begin])


def _texts(table: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The bytes of each list of tokens, given those of every id."""
    tokens = table.take(ids.values)
    ends = at.starts(at.lengths(tokens))[ids.offsets.to_numpy()].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), joined(tokens, b"").as_buffer()])


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def _lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def align_tokenizers(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """Tokens of every text by two tokenizers, and how they overlap.

    ``spec`` is the content of a byte-level tokenizer file (A), ``model`` a sentence-piece model (B). One row for
    each row: ``row`` (a number of its own), ``doc_id``, ``a_ids``, ``b_ids``; for each A token, ``n_linked``, how
    many B tokens it shares bytes with, and ``joined``, whether it starts inside the last of the token before it.
    Linked B tokens are consecutive, and a group of tokens ends where the next one isn't joined (see ``links``).

    NULL and empty texts have no tokens, nor have texts that a tokenizer doesn't keep byte by byte. Nothing is
    merged or dropped, so repeated rows and NULL ids come back as they are. Write the result to use it twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        aligner = _aligner(spec, model)
        for batch in at.text_slices(batches, budget=SLICE_BYTES):
            a, b, linked, joined, a_starts, b_starts = aligner.align(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"),
                 _lists(a_starts, pa.array(a)), _lists(b_starts, pa.array(b)),
                 _lists(a_starts, pa.array(linked)), _lists(a_starts, pa.array(joined))],
                names=["row", "doc_id", "a_ids", "b_ids", "n_linked", "joined"])
            row += batch.num_rows
        _aligner.cache_clear()  # idle workers share an executor with later stages

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, ALIGNED)


class _Links:
    """The links of a batch of aligned rows, as pairs of ids."""

    def __init__(self, batch: pa.RecordBatch):
        lists = {c: batch.column(c) for c in ("a_ids", "b_ids", "n_linked", "joined")}
        flat = {c: pc.list_flatten(v).to_numpy(zero_copy_only=False) for c, v in lists.items()}
        self.a, self.b, n, self.joined = flat["a_ids"], flat["b_ids"], flat["n_linked"].astype(np.int64), flat["joined"]
        self.a_starts, self.b_starts = (at.starts(pc.list_value_length(lists[c]).to_numpy()) for c in ("a_ids", "b_ids"))
        # A token's links end where those of all tokens up to it do, less the B tokens met twice.
        first = np.cumsum(n - self.joined) - n
        begin = at.starts(n)
        self.starts = begin[self.a_starts]
        self.token = np.repeat(np.arange(len(n)), n)
        self.b_token = np.arange(begin[-1]) + np.repeat(first - begin[:-1], n)

    def pairs(self) -> np.ndarray:
        return self.a[self.token].astype(np.int64) * PAIR + self.b[self.b_token]

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each A token and of each B token, numbered through the batch."""
        group = np.cumsum(~self.joined) - 1
        b_group = np.zeros(len(self.b), np.int64)
        b_group[self.b_token] = group[self.token]
        return group, b_group


def links(batch: pa.RecordBatch, same_group: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of a batch of aligned rows: numbers of the row, of the A token and of the B token in it.

    With ``same_group``, tokens are linked if they are in one group, whether or not they share bytes.
    """
    found = _Links(batch)
    token, b_token = found.token, found.b_token
    if same_group:
        group, b_group = found.groups()
        in_group = transposed(np.arange(len(b_group) + 1), b_group, int(group[-1]) + 1 if len(group) else 0)
        starts, b_token = multiply(np.arange(len(group) + 1), group, *in_group)
        token = at.owner(starts)
    row = at.owner(found.a_starts)[token]
    return row, token - found.a_starts[row], b_token - found.b_starts[row]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of aligned rows by their number of tokens; a row is never cut."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch.column("a_ids")).to_numpy()) // SLICE_TOKENS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(edges[:-1], edges[1:]) if j > i)
    pa.default_memory_pool().release_unused()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = _Links(batch)
        code, pairs = pd.factorize(found.pairs())
        # Once for each row that has the pair linked.
        held = pd.unique(at.owner(found.starts) * max(1, len(pairs)) + code) % max(1, len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.bincount(held, minlength=len(pairs)))],
                                         names=["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many rows link a pair of ids, and whether no other pair of its A id has more."""
    aligned.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    counts = (aligned.select("a_ids", "b_ids", "n_linked", "joined").mapInArrow(_count_pairs, "pair bigint, n bigint")
              .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a_id", F.shiftright("pair", 31)))
    highest = counts.groupBy("a_id").agg(F.max("n").alias("highest"))
    return counts.join(highest, "a_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _described(known: tuple[np.ndarray, np.ndarray, np.ndarray]):
    pairs, counts, best = (np.append(v, [-1] if len(v) == 0 else []).astype(np.int64) for v in known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = _Links(batch)
            codes = found.pairs()
            which, distinct = pd.factorize(codes)
            place = np.searchsorted(pairs[:-1], distinct)  # the last place takes what is beyond all pairs
            known_pair = pairs[place] == distinct
            hit = known_pair[which]
            sums = [at.per_text(np.where(known_pair, v[place], 0)[which], found.starts) for v in (counts, best)]
            row_of = at.owner(found.starts)[~hit]
            rest = _lists(at.starts(np.bincount(row_of, minlength=batch.num_rows)), pa.array(codes[~hit]))

            # Each group's A ids, then its B ids; a B token belongs to the group of the A tokens linked with it.
            group, b_group = found.groups()
            written = _written_groups(found, group, b_group)
            shared = at.per_text(row_sizes(np.arange(len(group) + 1), group, at.starts(np.bincount(b_group))),
                                 found.a_starts)
            numbers = [np.diff(found.a_starts), np.diff(found.b_starts),
                       at.per_text((~found.joined).astype(np.int64), found.a_starts), np.diff(found.starts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in numbers),
                 pa.array(sums[1].astype(np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(written),
                 pa.array(shared.astype(np.int64)), rest],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                       "n_in_group", "rest"])
    return run


def _written_groups(found: _Links, group: np.ndarray, b_group: np.ndarray) -> list[str]:
    """SHA-256 of each row's groups, written as a1,a2|b1;a3|b2,b3; empty without tokens."""
    a_last, b_last = (np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (group, b_group))
    # A token comes after all B tokens of earlier groups, a B token after all A tokens up to its own group.
    a_ends, b_ends = (at.starts(np.bincount(g)) for g in (group, b_group))
    code = np.empty(len(group) + len(b_group), np.int64)
    code[np.arange(len(group)) + b_ends[group]] = 3 * found.a.astype(np.int64) + a_last
    code[np.arange(len(b_group)) + a_ends[b_group + 1]] = 3 * found.b.astype(np.int64) + 2 * b_last
    written = _written_ids(1 << int(code.max(initial=0) // 3).bit_length()).take(pa.array(code))
    data, edges = memoryview(joined(written).as_buffer()), at.starts(at.lengths(written))[found.a_starts + found.b_starts].tolist()
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(edges[:-1], edges[1:])]


@lru_cache(maxsize=1)
def _written_ids(n: int) -> pa.Array:
    """Each id below ``n`` three times, as text with the sign after it: a comma, a bar and a semicolon."""
    ids, signs = pa.array(np.repeat(np.arange(n), 3)).cast(pa.string()), pa.array([",", "|", ";"])
    return pc.binary_join_element_wise(ids, signs.take(pa.array(np.tile(np.arange(3), n))), "")


def describe_alignment(aligned: DataFrame, counts: DataFrame, most: int = MOST_PAIRS) -> DataFrame:
    """One row for each aligned row: doc_id and

    ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, links whose pair is its A id's most frequent;
    ``count_sum``, the sum of the pairs' counts over all links; ``groups_sha256``, a digest of all groups; and
    ``n_in_group``, pairs of tokens of the same group. Both arguments have to be written tables.

    The ``most`` most frequent pairs go to every executor. Links with rarer pairs, if there are any, are joined;
    such a pair has few links by its nature.
    """
    spark = aligned.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    top = counts.orderBy(F.col("n").desc(), "pair").limit(most).toArrow().sort_by("pair")
    known = tuple(top.column(c).to_numpy().astype(t) for c, t in (("pair", np.int64), ("n", np.int64), ("best", np.int8)))
    shared = spark.sparkContext.broadcast(known)
    found = aligned.mapInArrow(
        lambda batches: _described(shared.value)(batches),
        "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string, n_in_group bigint, rest array<bigint>")
    if len(known[0]) < most:
        return found.drop("row", "rest")
    rare = (found.select("row", F.explode("rest").alias("pair")).join(counts, "pair").groupBy("row")
            .agg(F.sum("n").alias("more_sum"), F.count_if("best").alias("more_best")))
    return found.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256", "n_in_group")
