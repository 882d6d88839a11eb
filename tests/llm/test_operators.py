"""Every operator against the tokenizer library or a brute-force version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ontime.llm import (
    bpe_codec,
    language_model,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    vector_search,
    warc,
)

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def test_token_counts_and_codec_equal_the_library(docs, no_docs, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    ids = [library.encode(t, add_special_tokens=False).ids for _, t in rows]
    counted = token_counts.count_tokens(docs, tokenizer_json, limit=100)
    want = sorted((str(d), len(t.encode()), len(i), len(i) > 100) for (d, t), i in zip(rows, ids))
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()) == want
    decoded = bpe_codec.decode(bpe_codec.encode(docs, tokenizer_json), tokenizer_json)
    want = sorted((str(d), i, library.decode(i, skip_special_tokens=False)) for (d, _), i in zip(rows, ids))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in decoded.collect()) == want
    assert token_counts.count_tokens(no_docs, tokenizer_json).isEmpty()
    assert bpe_codec.encode(no_docs, tokenizer_json).isEmpty()


def test_shared_passages_are_cut_alike():
    passage = " ".join(f"word{i * 7919 % 1000}" for i in range(300)).encode()
    one, two = (bpe_codec.parts(start + passage) for start in (b"some text before ", b"another and longer start, "))
    assert b"".join(one).endswith(passage)
    assert len(set(one) & set(two)) > 0.8 * len(set(one))


def repeated_words(found: list[str]) -> int:
    windows = Counter(zip(found, found[1:], found[2:]))
    return len({i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)})


def test_quality_counts_and_verdicts(spark, docs, no_docs):
    judged = quality_rules.judge(quality_rules.count_features(docs)).collect()
    assert len(judged) == docs.count()
    for r in judged:
        found, lines = words(r.text), [x for x in (r.text or "").split("\n") if words(x)]
        f = r.features
        assert (f.by_word.n_words, f.word_chars, f.n_dup_lines) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)))
        assert (f.by_word.n_repeat_words, f.classes[3]) == (repeated_words(found), len(re.findall(r"[#*$%&|<>]", r.text or "")))
        assert r.verdict.base_failed == (len(found) < 50 or 100 * repeated_words(found) > 50 * len(found))
        assert not (r.verdict.base_failed and r.verdict.kept)
    assert quality_rules.judge(quality_rules.count_features(no_docs)).isEmpty()
    prose = " ".join(f"the cat{i} of house{i * 3} and tree{i * 7}" for i in range(60))
    shouting = prose.upper().replace(" ", "!! ")
    rows = [(i, prose.replace("cat", f"c{i}"), "en") for i in range(40)] + [(99, shouting, "en")]
    kept = quality_rules.judge(quality_rules.count_features(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {r.doc_id for r in kept.where("not verdict.kept").collect()} == {99}


def test_quality_verdicts_leave_texts_in_place(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality_rules.judge(quality_rules.count_features(docs))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicates_equal_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        found = words(lowered(text))
        sets[i] = set(zip(found, found[1:])) if len(found) > 1 else {tuple(found)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs, width=2).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_dedup.near_duplicates(no_docs).isEmpty()


def test_meetings_lose_no_link(spark):
    rnd = np.random.default_rng(3)
    base = np.arange(40)
    sets = {i: np.unique(np.where(rnd.random(40) < 0.12, rnd.integers(100, 10_000, 40), base)) for i in range(30)}
    rows = [(i, bytearray(s.astype(np.int64).tobytes())) for i, s in sets.items()]
    rare = near_dedup.rare_shingles(spark.createDataFrame(rows, "node long, shingles binary"), 80)
    alone = spark.createDataFrame([(i, i) for i in sets], "node long, component long")
    pairs = near_dedup.meetings(rare, alone, 80, everyone=True).collect()
    found = {frozenset((r.src, r.dst)) for r in pairs}
    for a in sets:
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                assert frozenset((a, b)) in found


def test_mix_meets_capped_targets(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i * 37 % 90), s) for i, s in enumerate(["a"] * 2000 + ["b"] * 300 + ["c"] * 400 + [None] * 400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc_id", "source", "mix.*")
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed.collect():
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    left, weight, want = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while weight:
        over = [s for s in weight if left * weight[s] / sum(weight.values()) > 2 * sizes[s]]
        if not over:
            want |= {s: left * w / sum(weight.values()) for s, w in weight.items()}
            break
        for s in over:
            want[s] = 2 * sizes[s]
        left -= sum(want[s] for s in over)
        weight = {s: w for s, w in weight.items() if s not in over}
    for s in sizes:
        assert math.isclose(targets[s], want[s], rel_tol=1e-9)
        assert abs(taken[s] - want[s]) <= 90
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(no_docs).isEmpty()


def test_language_model_counts_and_gain(docs, no_docs):
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    rows = [(r.doc_id, [*words(lowered(r.text)), ""]) for r in docs.select("doc_id", "text").collect()]
    count = Counter(w for i, found in rows if i is None or i % 5 != 2 for w in found)
    n, v = sum(count.values()), len(count)
    want = sorted((str(i), len(f), sum(w in count for w in f), round(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in f), 5)) for i, f in rows)
    got = language_model.score(docs, held).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    assert language_model.score(no_docs, held).isEmpty()


def test_language_model_beats_added_counts_on_held_out_texts(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    sums = language_model.score(table, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    # base_score takes all unseen words as one, while score tells them apart;
    # so spell them out for it with a model of the learned words.
    rows = [(r.doc_id % 7 == 2, [*words(lowered(r.text)), ""]) for r in table.select("doc_id", "text").collect()]
    count = Counter(w for held, found in rows if not held for w in found)
    unseen = Counter(w for held, found in rows if held for w in found if w not in count)
    automaton = language_model.Automaton(*language_model.gram_counts([w.encode() for w in count], np.array(list(count.values()))))
    spelled = automaton.score([w.encode() for w in unseen]) @ np.array(list(unseen.values()))
    assert sums[0] > sums[1] + spelled


def test_language_model_reads_texts_in_order(docs):
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    rows = [(r.doc_id, [*words(lowered(r.text)), ""]) for r in docs.select("doc_id", "text").collect()]
    learned = [found for i, found in rows if i is None or i % 5 != 2]
    count = Counter(w for found in learned for w in found)
    follows = Counter(pair for found in learned for pair in zip(["", *found], found))
    n, v = sum(count.values()), len(count)
    automaton = language_model.Automaton(*language_model.gram_counts([w.encode() for w in count], np.array(list(count.values()))))
    every = sorted({w for _, found in rows for w in found})
    alone = {w: math.log10(count[w] / (n + v) + v * 10**s / (n + v)) if count[w] else s + math.log10(v / (n + v)) for w, s in zip(every, automaton.score([w.encode() for w in every]))}
    k = language_model.PRIOR

    def chance(before, word):
        seen = follows[before, word]
        return math.log10(seen + k * 10 ** alone[word]) - math.log10(count[before] + k) if seen else alone[word] + math.log10(k / (count[before] + k))

    want = sorted((str(i), round(sum(map(chance, ["", *found], found)), 5)) for i, found in rows)
    assert sorted((str(r.doc_id), round(r.score, 5)) for r in language_model.score(docs, held).collect()) == want


def test_language_model_prefers_prose_to_its_words_shuffled(spark, small_dir):
    prose = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").select("text").collect()]
    shuffled = [" ".join(random.Random(1).sample(t.split(), len(t.split()))) for t in prose[:40]]
    table = spark.createDataFrame(list(enumerate(prose + shuffled)), "doc_id long, text string")
    got = language_model.score(table, (F.col("doc_id") < 40) | (F.col("doc_id") >= len(prose))).where("held_out").collect()
    assert sum(r.score for r in got if r.doc_id < 40) > sum(r.score for r in got if r.doc_id >= 40)


def test_language_model_prefers_prose_to_random_strings(spark, small_dir):
    prose = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").select("text").limit(60).collect()]
    rnd = random.Random(1)  # the strings are made up for the test
    strings = [re.sub(WORD, lambda w: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=len(w[0]))), t) for t in prose[:20]]
    table = spark.createDataFrame(list(enumerate(prose + strings)), "doc_id long, text string")
    got = language_model.score(table, (F.col("doc_id") < 20) | (F.col("doc_id") >= 60)).collect()
    each = {r.doc_id: r.score / r.n_tokens for r in got}
    assert all(each[i] > each[i + 60] for i in range(20))


def test_spelling_keeps_every_byte_run(spark):
    letters = np.random.default_rng(1).integers(97, 123, (420_000, 8), np.uint8)  # words made up for the test
    made = letters.tobytes().decode()
    found = [made[i : i + 8] for i in range(0, len(made), 8)]
    new = [a[:4] + b[4:] for a, b in zip(found[:50], found[50:])] + [a[:7] for a in found[:50]]
    texts = [" ".join(found[i::100]) for i in range(100)] + new
    got = language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") >= 100)
    scores = np.array([r.score for r in sorted(got.where("held_out").collect())])
    runs, counts = language_model.gram_counts([w.encode() for w in [*found, *[""] * 100]], np.ones(420_100, np.int64))
    assert len(runs) > 2_000_000
    over = scores - language_model.Automaton(runs, counts).score([w.encode() for w in new])
    assert np.ptp(over) < 1e-6


def test_language_model_is_the_same_for_any_number_of_blocks(docs, monkeypatch):
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    whole = sorted((str(r.doc_id), r.n_known, r.train_tokens, round(r.score, 6)) for r in language_model.score(docs, held).collect())
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    assert sorted((str(r.doc_id), r.n_known, r.train_tokens, round(r.score, 6)) for r in language_model.score(docs, held).collect()) == whole


def test_spelling_chances_add_up():
    automaton = language_model.Automaton(*language_model.gram_counts([b"aba", b"ab", b""], np.array([3, 2, 4])))
    letters = [bytes([b]) for b in range(256) if b != 32]
    ended = 10 ** automaton.score([b"", *letters])
    assert 0.4 < ended[0] < 0.5 and ended.sum() < 1


def test_archives_round_trip(spark):
    page = "<html>" + "x" * 200
    rows = [(5, "http://a/", page), (3, "http://b/ c\n", page), (4, None, page), (1, "u", None), (2, "u", ""), (7, "u", "é" * 49), (8, "u", "é" * 49), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(pages)
    index = warc.write_archives(pages, folder)
    got = warc.resolved(warc.read_records(index, folder)).collect()
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == page and i not in (3, None)
        want.append((str(i), len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(((str(r[0]), *r[1:]) for r in got), key=str) == sorted(want, key=str)
    chosen = warc.read_records(index.where("page_id = 7"), folder).collect()
    assert [(r.page_id, r.url, bytes(r.payload).decode()) for r in chosen] == [(7, "u", "é" * 49)]
    empty = warc.archive_folder(pages)
    assert warc.write_archives(pages.limit(0), empty).isEmpty()


def test_shards_are_even_and_gapless(spark, docs, no_docs):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 9)) for i in range(4000)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    size, slots = Counter(), {}
    for r in got:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 4000 and max(size.values()) - min(size.values()) < 0.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs).count() == docs.count()
    assert sharding.shard(no_docs).isEmpty()


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i // 4}") for i in range(2000)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), shards=20).collect()
    assert len({(r.doc_id // 4, r.shard) for r in got}) == 500
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 8


def test_classifier_ranks_held_out_texts(spark):
    rnd = np.random.default_rng(1)
    good, bad = [f"plain{i} word" for i in range(50)], [f"BUY{i}!! NOW$$" for i in range(50)]
    rows = [(i, " ".join(rnd.choice(good if i % 3 else bad, 80)), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (-1, None, 1), (-2, "", None)], "doc_id long, text string, label int")
    score = quality_classifier.fit(table.where("doc_id < 300"), table)
    scored = table.withColumn("score", score(F.col("text"))).collect()
    held = [r for r in scored if r.doc_id >= 300]
    assert min(r.score for r in held if r.label) > max(r.score for r in held if not r.label)
    assert all(0 <= r.score <= 1 for r in scored)
    frequent, texts = quality_classifier.sampled(table.union(table), table, sample=20, longest=10_000)
    assert frequent == {0: 268, 1: 532} and [len(set(t)) for t in texts.values()] == [len(t) for t in texts.values()] == [20, 20]
    assert spark.range(1).select(quality_classifier.fit(table.limit(0), table)(F.lit("x"))).first()[0] == 0.5


def test_search_equals_all_products(spark):
    rnd = np.random.default_rng(2)
    vectors = [rnd.normal(size=8).tolist() for _ in range(300)]
    vectors[20:30] = [vectors[20]] * 10  # ties
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<float>")
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float))
    got = {}
    for r in vector_search.search(table, F.col("vec_id") % 20 == 0, k=5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = {}
    for q in range(0, 300, 20):
        products = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -products)) if i != q][:5]
        want[q] = [(k + 1, int(i), int(products[i])) for k, i in enumerate(order)]
    assert {q: sorted(v) for q, v in got.items()} == want
    assert vector_search.search(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()
    assert vector_search.search(table.limit(3), F.col("vec_id") % 20 == 0).count() == 2
