"""Training-data operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import timeit
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import language, near_duplicates, queries, toxicity
from ledgerline.llm.anchors import find_anchors, repeated_anchors
from ledgerline.llm.corpus import maybe_among, stored
from ledgerline.llm.decontamination import find_contamination, remove_contamination
from ledgerline.llm.hashing import text_groups
from ledgerline.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from ledgerline.llm.nearest import nearest_neighbours
from ledgerline.llm.pieces import FALLBACK_PENALTY, PieceCoder, decode_pieces, encode_and_decode, encode_pieces
from ledgerline.llm.substring_dedup import cut_earlier_passages, earlier_spans
from ledgerline.llm.suffix_dedup import cut_repeats, front_coded, joined_stretches, merge_runs, read_run
from ledgerline.llm.token_store import _Encoder, read_document, read_tokens, write_tokens
from ledgerline.llm.url_rules import filter_urls
from ledgerline.sources.warehouse import table_location

# Columns named like those the operators add must not disturb them.
SCHEMA = "doc_id bigint, text string, lang string, spans string, n_words string, pieces string, score string, digest string"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, and NULL, empty, blank and non-ASCII ones."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "ti", "ru") for b in ("n", "s", "ß", "dar", "pel")]
    passage = " ".join(rng.choices(words, k=30))
    base = rng.choices(words, k=60)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:-1], "other"]), " ".join([*base[:30], "x", *base[31:]])]
    texts += [" ".join([*rng.choices(words, k=20), passage, *rng.choices(words, k=n)]) for n in (0, 5, 40)]
    texts += [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    texts += ["ab" * 60, "one two", "One  two", "", " \n ", None]
    rows = [(10 + i, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (10, "a different text under a used id"), (None, texts[4]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "s", "w", "p", "x", "d") for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(size: int, starts: list[int], window: int) -> list[bool]:
    return [any(s <= i < s + window for s in starts) for i in range(size)]


def test_stretches_of_one_text_are_joined():
    rng = np.random.default_rng(2)
    begins = rng.integers(0, 200, 80)
    found = np.column_stack([rng.integers(0, 5, 80), begins, begins + rng.integers(1, 9, 80)])
    covered = {(i, at) for i, b, e in found.tolist() for at in range(b, e)}
    joined = joined_stretches(found).tolist()
    assert {(i, at) for i, b, e in joined for at in range(b, e)} == covered
    assert all(a[0] < b[0] or a[2] < b[1] for a, b in zip(joined, joined[1:], strict=False))
    assert joined_stretches(found[:0]).shape == (0, 3)


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_bytes_equal_brute_force(documents, nothing, crowd):
    length = 40
    texts = [(i, (t or "").encode()) for i, t in _texts()]
    found = Counter(b[k : k + length] for _, b in texts for k in range(len(b) - length + 1))
    expected = []
    for i, b in texts:
        gone = _covered(len(b), [k for k in range(len(b) - length + 1) if found[b[k : k + length]] > 1], length)
        expected.append((i, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    got = [(r.doc_id, bytes(r.kept)) for r in cut_repeats(documents, length, crowd).collect()]
    assert Counter(got) == Counter(expected)
    assert cut_repeats(nothing, length).count() == 0


def test_texts_without_repeats_stay_where_they_are(spark):
    # Made-up texts: every tenth ends in the same passage, the others share nothing.
    texts = [(i, " ".join(f"{i}.{k}" for k in range(60)) + " the same passage" * 10 * (i % 10 == 0)) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string").repartitionByRange(4, "doc_id")
    before = {r.doc_id: r.part for r in documents.select("doc_id", F.spark_partition_id().alias("part")).collect()}
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        after = cut_repeats(documents, 100).select("doc_id", "spans", F.spark_partition_id().alias("part")).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(r.doc_id for r in after if r.spans) == list(range(0, 400, 10))
    sources = {}
    for r in after:
        if not r.spans:
            sources.setdefault(r.part, set()).add(before[r.doc_id])
    assert len(sources) == 4 and all(len(s) == 1 for s in sources.values())


def test_the_filter_for_joins_misses_no_key(spark):
    keys = spark.range(0, 30_000, 3).select(F.md5(F.col("id").cast("string")).alias("key"))
    rows = spark.range(30_000).select("id", F.md5(F.col("id").cast("string")).alias("name"))
    passed = {r.id for r in maybe_among(rows, "name", keys, "key").where("_listed").collect()}
    assert passed >= set(range(0, 30_000, 3)) and len(passed) < 10_100
    assert maybe_among(rows, "name", keys.limit(0), "key").where("not _listed").count() == 30_000


def test_frequent_and_rare_grams_are_counted_alike(spark):
    # Gram 0 is at every key, so it is counted where it lies; others occur once or twice.
    rows = [(k, [0, 7], [0, k // 2 + 1 if k < 10 else k + 100]) for k in range(20_000)]
    found = repeated_anchors(spark.createDataFrame(rows, "id bigint, at array<int>, gram array<bigint>"), "id")
    got = {r.id: (r["at"], r.crowd) for r in found.collect()}
    assert got == {k: ([0, 7], [20_000, 2]) if k < 10 else ([0], [20_000]) for k in range(20_000)}


def test_merged_runs_are_in_order_with_shared_prefixes():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(200)]
    runs = [sorted(strings[i::7]) for i in range(7)]
    merged = list(merge_runs([read_run(*front_coded(r)) for r in runs]))
    taken = [iter(r) for r in runs]
    order = [next(taken[run]) for run, _ in merged]
    assert order == sorted(strings)
    assert [n for _, n in merged[1:]] == [len(os.path.commonprefix([a, b])) for a, b in zip(order, order[1:], strict=False)]


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_earlier_passages_equal_brute_force(documents, nothing, crowd):
    window, first = 13, {}
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in _texts()]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, words in texts:
        starts = [k for k in range(len(words) - window + 1) if i is not None and first[tuple(words[k : k + window])] < i]
        gone = _covered(len(words), starts, window)
        expected.append((i, len(words), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    got = [(r.doc_id, r.n_words, r.kept) for r in cut_earlier_passages(documents, window, crowd).collect()]
    assert Counter(got) == Counter(expected)
    assert cut_earlier_passages(nothing, window).count() == 0


def test_near_duplicate_groups_equal_brute_force(documents, nothing):
    texts = _texts()
    sets = []
    for _, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group, strict=True))
    assert Counter(tuple(r) for r in near_duplicate_groups(documents, 3, 80).collect()) == expected
    assert near_duplicate_groups(nothing).count() == 0
    kept = one_of_each_group(documents, 3, 80)
    assert kept.columns == documents.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)


def test_contamination_finds_planted_passages_only(spark, documents, nothing):
    item = " ".join(f"Word{i}" for i in range(12))
    benchmark = spark.createDataFrame([(7, item), (8, "short one!"), (9, None), (10, "")], "item_id bigint, text string")
    rows = [(1, f"so: {item.lower()}, and more text that is clean"), (2, "a SHORT; one"), (3, "word1 word2 short"), (4, None)]
    planted = documents.limit(0).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: (r.n_words, list(r.hits), list(r["items"])) for r in find_contamination(planted, benchmark).collect()}
    assert got == {1: (19, list(range(1, 13)), ["7"]), 2: (3, [1, 2], ["8"]), 3: (3, [], []), 4: (0, [], [])}
    cut = {r.doc_id: r.text for r in remove_contamination(planted, benchmark, max_share=0.7).collect()}
    assert cut == {1: "so: and more text that is clean", 2: "a ", 3: "word1 word2 short", 4: None}
    assert find_contamination(nothing, benchmark).count() == 0
    assert find_contamination(documents, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_contamination_finds_words_that_end_in_sigma(spark):
    texts = spark.createDataFrame([(1, "ΛΟΓΟΣ.ΕΝΑΣ.ΜΕΓΑΣ")], "doc_id bigint, text string")
    found = find_contamination(texts, texts.withColumnRenamed("doc_id", "item_id")).first()
    assert (found.n_words, found.hits, found["items"]) == (3, [0, 1, 2], ["1"])


def test_pieces_round_trip_and_best_score(documents, nothing):
    with open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    both = decode_pieces(encode_pieces(documents, model), model, text="decoded")
    assert both.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0
    assert encode_pieces(nothing, model).count() == 0
    once = encode_and_decode(documents, model)
    assert Counter(map(str, once.select(*both.columns).collect())) == Counter(map(str, both.collect()))
    coder = PieceCoder(model)
    for text in ("a  b", "▁mark", "tab\tand\nline", "😀", " lead", "x" * 3000):
        assert coder.decode(coder.encode(text)) == text
    score = {t: (s, i) for t in coder.automaton for _, s, i in [coder.automaton.get(t)]}
    for word in (" understanding", " Straße", " zq☃x"):
        best = [(0.0)] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for begin in range(end):
                own = score.get(word[begin:end], (coder.fallback if end - begin == 1 else -np.inf, 0))[0]
                best[end] = max(best[end], best[begin] + own)
        ids = coder.encode(word[1:]).tolist()
        names = {i: s for s, i in score.values()}
        uncovered = sum(c not in coder.singles for c in word)
        assert sum(names.get(i, 0) for i in ids) + uncovered * coder.fallback == pytest.approx(best[-1])
    assert FALLBACK_PENALTY > 0


def test_token_store_holds_every_document_in_order(spark, documents, nothing):
    path = queries.tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    target = table_location(spark, f"tests/tokens-{random.getrandbits(40):x}")
    write_tokens(documents, content, target, end_id=2, by_piece=True)
    rows = read_tokens(spark, target).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    expected = Counter((i, tuple(whole.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in _texts())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    assert [a.tolist() for a in read_document(spark, target, 14)] == [list(t) for i, t in expected if i == 14]
    assert len(read_document(spark, target, 10)) == 3 and read_document(spark, target, 999) == []
    write_tokens(nothing, content, f"{target}-empty", end_id=2)
    assert read_tokens(spark, f"{target}-empty").count() == 0


def test_pieces_are_encoded_like_whole_texts():
    path = queries.tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        by_piece = _Encoder(file.read(), end_id=2, by_piece=True)
    texts = ["İ.", "Aİ, b", "É! é's", "word." * 30, "x" * 100 + " x", "don't (stop) 3.5%", "ΟΔΟΣ.", "e\u0301", "<|endoftext|> a", "½²Ⅷ\xa0한국어 मानक"]
    characters = [chr(c) for c in range(1, 0x11000) if not 0xD800 <= c < 0xE000]
    texts += [f"a{c}B '{c}" for c in characters]
    random.Random(3).shuffle(characters)
    texts += ["".join(characters[i:i + 3]) for i in range(0, len(characters), 3)]
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in by_piece(texts)]
        assert got == [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_neighbours_reach_recall_of_nine_tenths(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[:200] = vectors[0] + rng.normal(size=(200, 16)) / 50  # one crowded place
    odd = [(601, None), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [1.0]), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype("float64") @ vectors[::20].astype("float64").T
    shares = []
    for k, query in enumerate(range(0, 600, 20)):
        exact[query, k] = -np.inf
        shares.append(len(set(np.argsort(-exact[:, k])[:10]) & set(got[query])) / 10)
    assert len(got) == 30 and np.mean(shares) >= 0.9
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbours_of_a_small_table_equal_brute_force(spark):
    """With no more lists than a query always reads, ranks, scores and ties are exact."""
    rng = np.random.default_rng(5)
    distinct = rng.normal(size=(150, 6)) * rng.uniform(0.2, 3, (150, 1))
    vectors = np.vstack([distinct, distinct[:40], np.repeat(distinct[:1], 60, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (905, [0.0] * 6), (910, [float("nan")] * 6), (None, [1.0] * 6), (915, [1.0, None] * 3), (920, [1.0])]
    table = spark.createDataFrame([*rows, rows[3], *odd], "vec_id bigint, embedding array<double>").repartition(3)
    expected = {}
    for i in range(0, len(vectors), 5):
        scores = (vectors * vectors[i]).sum(1)
        order = sorted((j for j in range(len(vectors)) if j != i), key=lambda j: (-scores[j], j))[:12]
        expected |= {(i, n + 1): (j, scores[j]) for n, j in enumerate(order)}
    found = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=12).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == expected


def test_models_do_well_on_held_out_documents(spark, data_dir, documents, nothing):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = queries.languages(spark, root).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    labels = spark.read.parquet(f"{root}/labels.parquet")
    clean = queries.toxicity(spark, root).where("held_out").join(labels, "doc_id").where("toxic = 0").agg(F.avg("predicted"))
    assert clean.first()[0] < 0.05
    none = language.fit(nothing, F.lit(True))
    assert {r.lang_pred for r in language.identify(documents, none).collect()} == {"und"}
    flat = toxicity.fit(documents, spark.createDataFrame([], "doc_id bigint, toxic int"), "toxic", F.lit(True))
    assert toxicity.score_toxicity(documents, flat).where("score between 0 and 0.5").count() == documents.count()


def _sentences(syllables: str, count: int, size: int = 40) -> list[str]:
    """Made-up texts in an invented language that has only these syllables."""
    rng = random.Random(syllables)
    return [" ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(size)) for _ in range(count)]


def test_texts_that_switch_between_languages_are_kept(spark):
    tongues = {"aa": "ka lo mi", "bb": "shu vre zy", "cc": "ent orf ugg"}
    rows = [(t, lang) for lang, syllables in tongues.items() for t in _sentences(syllables, 20)]
    mixed = "\n".join(_sentences(syllables, 21)[-1] for syllables in tongues.values())
    rows += [(mixed, None), ("ψφ ξθ δω " * 20, None), ("12 34", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(61))


def test_rare_languages_and_long_texts_are_learned(spark):
    common, rare, long = (_sentences(s, 2_000 if s[0] == "k" else 3) for s in ("ka lo mi", "shu vre zy", "ent orf ugg"))
    rows = [*((t, "aa") for t in common), (rare[0], "bb"), ("12 " * 40_000 + f"{long[0]} " * 400, "cc")]
    rows += [(rare[0], "bb")] * 5 + [(None, "dd"), ("12", "dd"), ("", "dd")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string")
    texts = spark.createDataFrame([(common[1],), (rare[1],), (long[1],)], "text string")
    found = language.identify(texts, language.fit(docs, F.lit(True))).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "cc"]
    drawn = language.draw(docs, F.lit(True), 150)
    assert drawn.lang.value_counts().to_dict() == {"aa": 150, "bb": 1, "cc": 1}
    assert drawn.text.str.len().max() <= 20_019


def test_runs_of_letters_are_judged_as_a_whole(spark):
    plain, other = _sentences("ka lo mi", 30), _sentences("shu vre zy", 30)
    rows = [(i, t, "aa" if i < 30 else "bb") for i, t in enumerate(plain + other)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), F.lit(True))
    run = (plain[0][:60] + " ".join(other)).replace(" ", "")
    assert language.lines_of("½ ² Ⅷ 12 _") == []
    assert "".join(w for line in language.lines_of(run) for w in line) == run
    assert language.identify(spark.createDataFrame([(run,)], "text string"), model).first().lang_pred == "bb"


def test_words_are_found_about_as_fast_as_letters():
    text = "\n".join(_sentences("ka lo mi ψφ", 200))
    letters = re.compile(r"[^\W\d_]+")
    assert language.lines_of(f"{text}½a") == [letters.findall(line) for line in f"{text} a".split("\n")]

    def seconds(find) -> float:
        return min(timeit.repeat(lambda: find(text), number=1, repeat=5))

    assert seconds(language.lines_of) < 6 * seconds(letters.findall)


def test_texts_move_once_to_be_compared_whole(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(near_duplicates, "stored", kept)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = _sentences("ka lo mi", 3)
        docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id bigint, text string")
        groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 3, 80).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert groups == {0: 0, 1: 1, 2: 2, 3: 0}
    whole = plans[2].split("MapInPandas")[1].split("Join")[0]
    assert "Aggregate" in whole and "Exchange" not in whole


def test_texts_are_told_apart_by_sixteen_bytes(documents):
    assert {len(r.digest) for r in earlier_spans(documents.select("doc_id", "text")).collect()} == {16}


def test_urls_follow_curated_rules_first(spark):
    urls = ["https://A.Example.NET/en/1", "http://x.net/", "http://example.com/de/x?y", "http://b.org/fr/#t", "no url", None, "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit("old"))
    got = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, queries.URL_RULES).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("x.net", "/", "net/"), 2: ("example.com", "/de/x", "example.com/de/"),
                   3: ("b.org", "/fr/", "org/fr/"), 4: ("", "", None), 5: ("", "", None), 6: ("net", "", None)}
    assert filter_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert zlib.crc32(b"5") % 5 == spark.sql("select crc32(cast('5' as binary)) % 5").first()[0]


def test_rules_mined_from_judged_urls_decide_others(spark):
    urls = [f"http://s{i}.net/mp3/{i}" for i in range(30)] + [f"http://s{i}.org/fr/v2/{i}" for i in range(30)]
    urls += ["http://new.example/mp3/7", "http://new.example/v2/7", "http://new.example/other/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, queries.URL_RULES, default="unknown").collect()}
    assert got[0] == ("net/", "block") and got[30] == ("org/fr/", "allow")
    assert [got[i] for i in (60, 61, 62)] == [(None, "block"), (None, "allow"), (None, "unknown")]


def test_many_texts_are_hashed_in_little_memory():
    # Made-up texts of 4 MB in all.
    texts = [" ".join(map(str, range(i, i + 300))) for i in range(0, 600_000, 300)]
    tracemalloc.start()
    try:
        for _, group in text_groups(texts):
            near_duplicates.shingle_sets(group, 5)
            find_anchors(np.frombuffer(b"".join(group), "uint8"), np.array([len(t) for t in group]), 200, 80)
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
