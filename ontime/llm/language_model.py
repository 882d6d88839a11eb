"""Log probabilities of texts under a smoothed backoff model.

A token is a word, with A-Z in lower case, or the end of the text.  A text is
read from left to right, and the token before is the state: a token's
probability mixes how often it follows that one with how often the corpus has
it at all, and this with how it is spelled.  The spelling model is an
automaton: its states are the last bytes of a word (up to ``CONTEXT``), its
arcs the bytes seen after them, and where a state lacks an arc, a weighted
failure arc leads to the state with one byte less.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 5
SPREAD = 0x9E3779B97F4A7C15  # odd, so that multiplying by it loses nothing
EDGE = 32  # a space before and after each word; no word holds one
BLOCK_BYTES = 8 << 20
PRIOR = 200  # as many times a word must be seen for its followers to weigh as much as the word model
LEAST_PARTS = 32  # of the counts, so that no row is large
KINDS = ("word", "pair", "run")
ANSWER = ("part", "block", "n_all", "kinds", "word", "pair", "run", "run_total", "run_kinds")


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of all texts, the number of each token in that
    list, and the text it is in.  The end of a text is the empty word."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    real = pc.not_equal(words, "")  # white space at either end leaves an empty string
    coded = pa.concat_arrays([words.filter(real), pa.array([""] * len(texts), words.type)]).dictionary_encode()
    row = np.concatenate([row[real.to_numpy(zero_copy_only=False)], np.arange(len(texts))])
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy(), row


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes with an edge before each word and after the last, the
    place of each word's first edge, and how many bytes follow it, the closing
    edge included."""
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64), np.cumsum(size) - size, size


def gram_counts(words: list[bytes], counts_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of 1 to ``CONTEXT + 1`` bytes in the words and their edges,
    packed with its length above 56 bits, and how often it occurs."""
    data, starts, size = spelled(words)
    n = len(data)
    depth = np.arange(1, n) - np.repeat(starts, size)
    weight = np.repeat(counts_of, size)
    run, keys, counts = data[1:], [], []
    for k in range(min(CONTEXT + 1, n)):
        if k:
            run = run | np.r_[np.zeros(k - 1, np.int64), data[: n - k]] << 8 * k
        inside = depth >= k
        runs = pa.table({"run": run[inside] | (k + 1) << 56, "n": weight[inside]}).group_by("run").aggregate([("n", "sum")])
        keys.append(runs["run"].to_numpy())
        counts.append(runs["n_sum"].to_numpy())
    return np.concatenate(keys), np.concatenate(counts)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` have the wanted ones, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def followers(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the bytes before each run's last one are followed by any
    byte, and by how many different ones.  All runs that share them are needed."""
    _, at = np.unique(keys >> 8, return_inverse=True)
    return np.bincount(at, counts)[at], np.bincount(at, counts > 0)[at]


class Automaton:
    """The spelling model, with interpolated Witten-Bell smoothing.

    ``total`` and ``kinds`` are the followers of each run; without them,
    ``keys`` must be all runs of the corpus.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: np.ndarray | None = None, kinds: np.ndarray | None = None):
        if total is None or kinds is None:
            total, kinds = followers(keys, counts)
        order = np.argsort(keys)
        self.keys, counts, total, kinds = (x[order] for x in (keys, counts, total, kinds))
        chance, states, fails = np.full(len(keys), 1 / 256), [], []
        fail = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        for k in range(CONTEXT + 1):
            own = np.flatnonzero(self.keys >> 56 == k + 1)
            gram = self.keys[own] & ((1 << 56) - 1)
            state, first = np.unique(gram >> 8, return_index=True)
            shorter, has = find(self.keys, gram & ((1 << 8 * k) - 1) | k << 56)
            lower = np.where(has, chance[shorter], 1 / 256) if len(own) else 0.0
            chance[own] = counts[own] / np.maximum(total + kinds, 1)[own] + fail[own] * lower
            states.append(state | k << 56)
            fails.append(np.log10(fail[own][first]))
        self.arcs, self.states, self.fails = np.log10(chance), np.concatenate(states), np.concatenate(fails)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's spelling: one pass from left to
        right over all words at once, each with its own state and sum."""
        data, starts, size = spelled(words)
        total, context, depth = np.zeros(len(words)), np.full(len(words), EDGE), np.ones(len(words), np.int64)
        live = np.arange(len(words))
        for step in range(1, int(size.max(initial=0)) + 1):
            live = live[size[live] >= step]
            byte = data[starts[live] + step]
            left, state, length, read = live, context[live], depth[live], byte
            while len(left):
                arc, has = find(self.keys, (state << 8 | read) | (length + 1) << 56)
                total[left[has]] += self.arcs[arc[has]]
                left, state, length, read = (x[~has] for x in (left, state, length, read))
                fail, known = find(self.states, state | length << 56)
                total[left[known]] += self.fails[fail[known]]
                total[left[length == 0]] -= math.log10(256)
                left, state, length, read = (x[length > 0] for x in (left, state, length, read))
                length = length - 1
                state = state & ((1 << 8 * length) - 1)
            context[live] = (context[live] << 8 | byte) & ((1 << 8 * CONTEXT) - 1)
            depth[live] = np.minimum(depth[live] + 1, CONTEXT)
        return total


def dealt(runs: np.ndarray) -> np.ndarray:
    """A key for each byte run, with its last byte lowest.  The bytes before it
    and their number are spread over the upper 56 bits, one to one."""
    before = (runs & ((1 << 56) - 1)) >> 8 | (runs >> 56) << 40
    return before.astype(np.uint64) * np.uint64(SPREAD) << np.uint64(8) | (runs & 255).astype(np.uint64)


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(d, np.uint8).reshape(8, -1).T for d in data]
    return np.ascontiguousarray(np.concatenate(parts)).view("<u8").ravel()


def wanted(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, dict]:
    """The code and text of each token in reading order, and by kind the sorted
    distinct keys of the texts, how often learned texts have them, and what
    finds them.  The first token of a text follows the end of another."""
    words, code, row = tokens(texts["text"].combine_chunks())
    reading = np.argsort(row, kind="stable")
    code, row = code[reading], row[reading]
    learned = ~texts["held_out"].to_numpy().astype(bool)
    counts = np.bincount(code, learned[row], len(words)).astype(np.int64)
    keys = hashes(words)
    before = np.roll(code, 1)
    pairs, pair = np.unique(keys[before] * np.uint64(SPREAD) + keys[code], return_inverse=True)
    order = np.argsort(keys)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    runs, run_counts = gram_counts(words, counts)
    by_key = np.argsort(dealt(runs))
    return code, row, {
        "word": (keys[order], counts[order], (words, place)),
        "pair": (pairs, np.bincount(pair, learned[row], len(pairs)).astype(np.int64), (before, pair)),
        "run": (dealt(runs)[by_key], run_counts[by_key], runs[by_key]),
    }


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    for every row of ``docs``; the model learns from rows not held out.

    With a token's count c, all N tokens, V distinct ones and the automaton's
    probability s of its spelling, its probability anywhere is
    ``p = (c + V * s) / (N + V)``, for tokens that training lacks too.  After a
    token seen h times, f of them before this one, it is
    ``(f + PRIOR * p) / (h + PRIOR)``.  ``base_score`` adds one to each count
    instead and takes all tokens that training lacks as one.

    Texts are dealt into blocks of about ``BLOCK_BYTES``.  Each block sends its
    distinct words, word pairs and byte runs with their counts to at least as many parts, by
    ranges of their keys.  A part adds up the counts of all blocks and answers each
    one in the order it asked, so no task ever holds the whole model, and
    nothing is left out of it.  A null or empty text is its end alone; null ids
    and repeated rows each give a row; other columns are ignored; without any
    text to learn from, spellings are uniform.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), held_out.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    parts = max(blocks, LEAST_PARTS)
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(blocks, "block")

    def ask(texts: pa.Table) -> pa.Table:
        columns = {"part": pa.array(range(parts), pa.int64()), "block": pa.array([texts["block"][0].as_py()] * parts, pa.int64())}
        for kind, (keys, counts, _) in wanted(texts)[2].items():
            cuts = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
            columns[kind] = pa.array(map(packed, np.split(keys, cuts)), pa.binary())
            columns[f"{kind}_n"] = pa.array(map(packed, np.split(counts, cuts)), pa.binary())
        return pa.table(columns)

    def add_up(asked: pa.Table) -> pa.Table:
        columns = {"part": asked["part"], "block": asked["block"]}
        for kind in KINDS:
            sent = asked[kind].to_pylist()
            keys, at = np.unique(unpacked(sent), return_inverse=True)
            counts = np.bincount(at, unpacked(asked[f"{kind}_n"].to_pylist()), len(keys)).astype(np.int64)
            answers = {kind: counts}
            if kind == "word":
                columns["n_all"] = pa.array([int(counts.sum())] * len(asked), pa.int64())
                columns["kinds"] = pa.array([int((counts > 0).sum())] * len(asked), pa.int64())
            if kind == "run":
                answers["run_total"], answers["run_kinds"] = followers(keys, counts)
            cuts = np.cumsum([len(s) // 8 for s in sent])[:-1]
            for name, values in answers.items():
                columns[name] = pa.array(map(packed, np.split(values[at], cuts)), pa.binary())
        return pa.table(columns).select(ANSWER)

    def answer(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        code, row, asked = wanted(texts)
        n_all, kinds = (pc.sum(counts[c]).as_py() for c in ("n_all", "kinds"))
        got = {name: unpacked(counts[name].to_pylist()).astype(np.int64) for name in ANSWER[4:]}
        words, place = asked["word"][2]
        c = got["word"][place]
        spelling = Automaton(asked["run"][2], got["run"], got["run_total"], got["run_kinds"]).score(words) * math.log(10)
        with np.errstate(divide="ignore"):
            alone = np.logaddexp(np.log(c), math.log(max(kinds, 1)) + spelling) - math.log(n_all + max(kinds, 1))
            before, pair = asked["pair"][2]
            chance = np.logaddexp(np.log(got["pair"])[pair], math.log(PRIOR) + alone[code]) - np.log(c + PRIOR)[before]
        n = len(texts)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(np.bincount(row, minlength=n).astype(np.int64)),
                "n_known": pa.array(np.bincount(row, (c > 0)[code], n).astype(np.int64)),
                "train_tokens": pa.array(np.full(n, n_all, np.int64)),
                "base_score": pa.array(np.bincount(row, np.log10((c + 1) / (n_all + kinds + 1))[code], n)),
                "score": pa.array(np.bincount(row, chance, n) / math.log(10)),
            }
        )

    by_kind = ", ".join(f"{kind} binary, {kind}_n binary" for kind in KINDS)
    asked = blocked.groupBy("block").applyInArrow(ask, f"part long, block long, {by_kind}")
    numbers = ", ".join(f"{name} {'long' if i < 4 else 'binary'}" for i, name in enumerate(ANSWER))
    answers = asked.groupBy("part").applyInArrow(add_up, numbers)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(answer, schema)
