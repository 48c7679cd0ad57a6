"""Language-model scores by a probabilistic suffix tree.

Symbols are the bytes of a text's lower-case words, with one space between words and a line feed
as the end. A node of the tree is a context of up to DEPTH bytes with a distribution of the next
one. A context is a node

* if it has at most SHORT bytes;
* or if it occurs LEAST_COUNT times in the training texts, however many there are, and its
  distribution, or that of a longer context that ends with it, diverges from its parent's: the
  training text behind it is more likely by a factor of e^LEAST_GAIN.

Each distribution is smoothed with its parent's, by the number of different symbols seen. A text
is scored by the longest node that its last bytes match, byte by byte.

The tree grows with the corpus, so no process holds it whole. Documents are split into blocks of
some BLOCK_BYTES, and the distinct runs of DEPTH + 1 bytes of each block are dealt out by the end
of their context. All that a branch of the tree needs is then in one place, where it is built and
gives each run its score; the scores go back to the blocks. Only the contexts of up to SHORT bytes,
whose number the alphabet bounds, are sent to every branch. Runs, words and their counts travel as
packed numbers, one binary value for each block and branch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.words import Words, hash_words, mix, small_batches, split_words
from tallybayes.sources.storage import materialize

DEPTH = 6
SHORT = 2
LEAST_COUNT = 2
LEAST_GAIN = 5.0
#: Parts of the tree that are built apart.
BRANCHES = 1024
#: Text whose runs and words are looked up together.
BLOCK_BYTES = 32 << 20
#: Distinct runs of single batches that are held before they are merged.
HELD = 1 << 22
START = b"\n" * DEPTH


def _predicted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends with each byte of each text, and where each text's runs begin."""
    parts = [START + b" ".join((t or b"").lower().split()) + b"\n" for t in texts.cast(pa.binary()).to_pylist()]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    first = np.cumsum(size) - size
    data = b"\n" * 7 + b"".join(parts)
    # the eight bytes that end with each one, as a number
    runs = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.int64)
    runs &= (1 << 8 * (DEPTH + 1)) - 1
    inside = np.ones(len(runs), bool)
    inside[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return runs[inside], first - DEPTH * np.arange(len(first))


def _word_keys(words: Words) -> np.ndarray:
    return (hash_words(words) >> np.uint64(2)).view(np.int64)


def _firsts(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ascending, prepend=-1))


def _tally(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and how often training texts have them; keys are below 2^62."""
    marked = np.sort(keys << 1 | trained)
    first = _firsts(marked >> 1)
    return marked[first] >> 1, np.add.reduceat(marked & 1, first) if len(first) else first


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x).astype(np.int64) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 2
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else first


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: those of sorted or small numbers compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _shorter(run: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct last `size` bytes of runs, their counts, and which of them each run has."""
    short, up = np.unique(run & ((1 << 8 * size) - 1), return_inverse=True)
    return short, np.bincount(up, n, len(short)), up


def _smoothed(run: np.ndarray, n: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability of each run's last byte, the number of its context, and which contexts diverge.

    Runs ascend; `before` has the probabilities behind the parents of their contexts.
    """
    context = np.cumsum(np.diff(run >> 8, prepend=-1) != 0) - 1
    total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
    seen = np.maximum(total + kinds, 1)[context]
    p = np.where(total[context] > 0, (n + kinds[context] * before) / seen, before)
    gain = np.bincount(context, n * np.log(p / before))
    return p, context, (total >= LEAST_COUNT) & (gain >= LEAST_GAIN)


def short_contexts(run: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The probability of the last byte of each run of SHORT + 1 bytes; runs are distinct and ascend."""
    steps = []
    for size in range(SHORT, -1, -1):
        shorter, count, up = _shorter(run, n, size)
        steps.append((run, n, up))
        run, n = shorter, count
    p = np.full(len(run), 1 / 256)
    for run, n, up in reversed(steps):
        p = _smoothed(run, n, p[up])[0]
    return p


def score_runs(run: np.ndarray, n: np.ndarray, short_run: np.ndarray, short_p: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each run behind the others.

    Runs are distinct and ascend, and n is how often the training texts have them, which can be 0.
    They are all those whose contexts have certain last SHORT + 1 bytes.
    """
    steps = []
    for size in range(DEPTH, SHORT, -1):
        shorter, count, up = _shorter(run, n, size)
        steps.append((run, n, up))
        run, n = shorter, count
    p = score = short_p[np.searchsorted(short_run, run)]
    levels = []
    for run, n, up in reversed(steps):
        p, context, node = _smoothed(run, n, p[up])
        levels.append((p, context, node, up))
    for (_, parent, above, _), (_, context, node, up) in zip(levels[-2::-1], levels[:0:-1]):
        above[parent[up[node[context]]]] = True
    for p, context, node, up in levels:
        score = np.where(node[context], p, score[up])
    return np.log10(score)


def _branch(kind: str, keys: np.ndarray) -> np.ndarray:
    """The branch that keys belong to: runs by the last SHORT + 1 bytes of their context."""
    if kind == "run":
        keys = (keys >> 8) & ((1 << 8 * (SHORT + 1)) - 1)
    return (mix(keys.astype(np.uint64)) % np.uint64(BRANCHES)).astype(np.uint16)


def _count_by_block(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, kind, branch, keys, counts, total): packed runs or words, how often training texts have
    them, and the sum of that.

    A block's numbers are held until its last text; only one block is held at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {"run": [], "word": []}

        def add(kind: str, keys: np.ndarray, trained: np.ndarray) -> None:
            parts = held[kind]
            parts.append(_tally(keys, trained))
            if sum(len(k) for k, _ in parts[1:]) > HELD:
                parts[:] = [_merged(parts)]

        def dealt(block: int) -> Iterator[pa.RecordBatch]:
            for kind, parts in held.items():
                keys, counts = _merged(parts)
                parts.clear()
                branch = _branch(kind, keys)
                order = np.argsort(branch, kind="stable")
                found, begin = np.unique(branch[order], return_index=True)
                lists = [[_pack(v) for v in np.split(x[order], begin[1:])] if len(x) else [] for x in (keys, counts)]
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(found), block), "kind": [kind] * len(found), "branch": found.astype(np.int64),
                    "keys": pa.array(lists[0], pa.binary()), "counts": pa.array(lists[1], pa.binary()),
                    "total": np.add.reduceat(counts[order], begin) if len(begin) else begin,
                })

        last = None
        for rows in small_batches(batches):
            ids = rows["block"].to_numpy()
            begin = _firsts(ids)
            for a, b in zip(begin, np.append(begin[1:], len(ids))):
                if last is not None and last != ids[a]:
                    yield from dealt(last)
                last, batch = ids[a], rows.slice(a, b - a)
                trained = ~batch["held_out"].to_numpy(zero_copy_only=False)
                words = split_words(batch["text"])
                add("word", _word_keys(words), trained[words.text_of()])
                runs, first = _predicted(batch["text"])
                add("run", runs, np.repeat(trained, np.diff(first, append=len(runs))))
        if last is not None:
            yield from dealt(last)

    return docs.select("block", "held_out", "text").repartitionById(blocks, F.col("block").cast("int")).mapInArrow(
        count, "block long, kind string, branch long, keys binary, counts binary, total long"
    )


def _by_branch(counted: DataFrame, value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(block, kind, keys, found, seen): the values of each block's keys, given all keys and counts of a branch.

    One row of each branch has in `seen` how many of its keys training texts have, the others 0.
    """

    def find(rows: pa.Table) -> pa.Table:
        lists = [_unpack(k) for k in rows["keys"].to_pylist()]
        keys, counts = _merged([(k, _unpack(c)) for k, c in zip(lists, rows["counts"].to_pylist())])
        values = value(keys, counts)
        found = pa.array([_pack(values[np.searchsorted(keys, k)]) for k in lists], pa.binary())
        seen = np.zeros(len(lists), np.int64)
        seen[0] = np.count_nonzero(counts)
        return pa.table({"block": rows["block"], "kind": rows["kind"], "keys": rows["keys"], "found": found, "seen": seen})

    return counted.groupBy("branch").applyInArrow(
        find, "block long, kind string, keys binary, found binary, seen long"
    )


def _run_scores(counted: DataFrame) -> DataFrame:
    """The runs of each block and the log10 probabilities of their last bytes."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                held.append(_shorter(_unpack(keys), _unpack(counts), SHORT + 1)[:2])
            held = [_merged(held)]
        yield pa.RecordBatch.from_pydict({"run": held[0][0], "n": held[0][1]})

    short = counted.select("keys", "counts").mapInArrow(shorten, "run long, n long")
    short = short.groupBy("run").agg(F.sum("n").alias("n")).toArrow().sort_by("run")
    run = short["run"].to_numpy()
    shared = counted.sparkSession.sparkContext.broadcast((run, short_contexts(run, short["n"].to_numpy())))
    return _by_branch(counted, lambda runs, n: score_runs(runs, n, *shared.value).astype(np.float32))


def _table(known: pa.Table, kind: str, value: type) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a kind, ascending, and their values."""
    rows = [(k, f) for k, f, of in zip(*(known[c].to_pylist() for c in ("keys", "found", "kind"))) if of == kind]
    keys = np.concatenate([np.zeros(0, np.int64), *[_unpack(k) for k, _ in rows]])
    found = np.concatenate([np.zeros(0, value), *[_unpack(f, value) for _, f in rows]])
    order = np.argsort(keys)
    return keys[order], found[order]


def _sum_by_text(runs: np.ndarray, first: np.ndarray, run: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The sum of the scores of each text's runs. Sorted runs are found much faster, so 256 texts
    at a time are sorted, each run with the number of its text in the lowest byte."""
    total, ends = np.zeros(len(first)), np.append(first, len(runs))
    for a in range(0, len(first), 256):
        b = min(a + 256, len(first))
        text = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
        marked = np.sort(runs[ends[a] : ends[b]] << 8 | text)
        total[a:b] = np.bincount(marked & 255, score[np.searchsorted(run, marked >> 8)], b - a)
    return total


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of `docs` (doc_id, text, held_out) by a tree of those not held out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score: the log10
    probability of the text by the tree, and, to compare, by single words. There a word seen c
    times has (c + 0.1) / (N + 0.1 * (V + 1)), with N training tokens of V kinds; each text ends
    with one more token. n_known tokens were seen in training. Null texts are empty ones.
    Repeated rows and rows without doc_id are learnt from and scored like others; a null in
    held_out counts as false. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(1)), F.count_if(~F.coalesce("held_out", F.lit(False)))).first()
    blocks, ends = max(1, -(-(size[0] or 0) // BLOCK_BYTES)), size[1]
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )
    counted = materialize(_count_by_block(docs, blocks), "counts-by-block")
    words = materialize(_by_branch(counted.where("kind = 'word'"), lambda _, n: n), "word-counts")
    runs = _run_scores(counted.where("kind = 'run'"))
    kinds = (words.agg(F.sum("seen")).first()[0] or 0) + (ends > 0)
    tokens = (counted.where("kind = 'word'").agg(F.sum("total")).first()[0] or 0) + ends
    below = tokens + 0.1 * (kinds + 1)
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        word, count = _table(known, "word", np.int64)
        run, run_score = _table(known, "run", np.float32)
        parts = []
        for batch in small_batches(texts.to_batches()):
            words = split_words(batch["text"])
            distinct, index = np.unique(_word_keys(words), return_inverse=True)
            c = count[np.searchsorted(word, distinct)][index]
            text, n = words.text_of(), batch.num_rows
            base = np.bincount(text, np.log10((c + 0.1) / below), n) + np.log10((ends + 0.1) / below)
            n_known = np.bincount(text, c > 0, n).astype(np.int64) + (ends > 0)
            columns = [batch["doc_id"], batch["held_out"], np.diff(words.first) + 1, n_known, np.full(n, tokens), base]
            columns.append(_sum_by_text(*_predicted(batch["text"]), run, run_score))
            parts.append(pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names))
        schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), *[(c, pa.int64()) for c in names[2:5]], *[(c, pa.float64()) for c in names[5:]]])
        return pa.Table.from_batches(parts, schema)

    known = words.unionByName(runs).drop("seen")
    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
