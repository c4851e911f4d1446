"""Operators on small texts made up for these tests, odd rows included."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.llm import decontamination, language, mixing, near_duplicates, nearest, pii, quality, sharding, tokens, toxicity

WORDS = [a + b + c for a in ("ba", "ko", "ri", "su", "te") for b in ("lan", "mir", "dos") for c in ("a", "en", "ik", "or")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    """Plain prose, a null, an empty, a blank and a long text, repeated rows, and columns that operators use as names."""
    rows = [(i, prose(i, 20 + i), f"src{i % 4}" if i % 7 else None) for i in range(60)]
    rows += [(100, None, "src1"), (101, "", None), (102, " \n ", "src2"), (103, prose(103, 30_000), "src3"), (5, rows[5][1], rows[5][2])]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = {c: F.lit("x") for c in ("id", "size", "shard", "score", "label", "cell", "key", "copy", "_x")}
    return table.withColumn("lang", F.lit("en")).withColumns(extra)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")


def test_mix_meets_targets_and_repeats_no_text_more_than_twice(documents):
    rows = mixing.mix_sources(documents, block_words=8).collect()
    text = {r["doc_id"]: r for r in documents.collect()}
    assert len(rows) == 65 and all(r["size"] == len((text[r["doc_id"]]["text"] or "").split()) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        source = text[r["doc_id"]]["source"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    assert sorted(mixing.mix_sources(documents, block_words=8).collect()) == sorted(rows)


def test_rare_source_of_short_texts_meets_its_target_over_many_shards(spark):
    rows = [(i, prose(i, 400), "books") for i in range(500)] + [(1000 + i, prose(i, 5), "titles") for i in range(300)] + [(2000, prose(1, 9), "notes")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1, 1, 1), shard_words=1000).collect()
    for size, total in ((400, 200_000), (5, 1500), (9, 9)):
        own = [r for r in mixed if r["size"] == size]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=64) and own[0]["source_size"] == total
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert all(r["taken"] == 2 * r["size"] for r in mixed if r["size"] < 400)


def test_long_texts_alone_in_their_shard_are_kept_as_often_as_their_target_says(spark):
    rows = [(i, prose(i, 300), "books") for i in range(300)] + [(1000 + i, prose(i, 50), "pages") for i in range(4200)] + [(9000, " ", "books")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"weights": (1, 9), "share": 1.0, "shard_words": 300}
    target = mixing.mix_sources(docs, **options).where("size = 300").first()["target"]
    kept = [r[0] for r in mixing.mixed_rows(docs, **options).where("source = 'books'").select("doc_id").collect()]
    assert 0.3 < target / 90_000 < 0.4 and 300 * (len(kept) - 1) == pytest.approx(target, rel=0.25) and kept.count(9000) == 1
    assert sorted(kept) == sorted(r[0] for r in mixing.mixed_rows(docs, **options).where("source = 'books'").select("doc_id").collect())


def test_apportionment_equals_one_block_at_a_time(spark):
    rng = np.random.default_rng(3)
    wanted = {(s, i): float(rng.pareto(1) * 50 + 1) for s in range(12) for i in range(1 + s)}
    got = {(r[0], r[1]): r[2] for r in mixing.apportion(spark.createDataFrame([(*k, v) for k, v in wanted.items()], "shard long, source_no int, want double"), 8).collect()}
    for shard in range(12):
        own = {i: w for (s, i), w in wanted.items() if s == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(round(sum(own.values()) / 8)):
            seats[max(own, key=lambda i: (own[i] / (2 * seats[i] + 1), -i))] += 1
        assert seats == {i: got[shard, i] for i in own}


def test_shards_are_balanced_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, f"{i % 1900} " + "x" * (i % 97)) for i in range(6000)] + [(9000 + i, "hot") for i in range(3000)] + [(20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sharding.shard_documents(docs, shards=8).collect()
    texts, load, slots, where = dict(rows), Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[text].add(r["shard"])
    assert max(load.values()) < 1.03 * sum(load.values()) / 8 and len(load) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in where.items() if text != "hot")


def test_a_new_shard_takes_keys_only_into_itself_while_none_is_full():
    units = [(i * 2**50, [1]) for i in range(2000)]
    before, after = (sharding.walk(units, n, 64, slack=50) for n in (8, 9))
    assert all(a == b or a == [8] for a, b in zip(after, before)) and [8] in after


def test_equal_texts_are_divided_only_where_no_shard_has_room(spark):
    rows = [(i, f"text {i} " + "y" * 60) for i in range(3000)] + [(10_000 + i, f"copied {i % 5} " + "z" * 60) for i in range(1500)]
    where = defaultdict(set)
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect():
        where[r["text_crc32"]].add(r["shard"])
    assert all(len(shards) == 1 for shards in where.values())  # each of the five groups fills half a shard


def test_token_counts_equal_the_tokenizer(spark, documents):
    import sentencepiece

    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model):
        pytest.skip("TOKENIZER_DIR names no folder with the model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    odd = ["  two  spaces ", "\n\n a\tb\r\n", "<s>hi</s> <unk>", "é ﬁ 　  x 👍🏽", " ", "\n", "a\x00b", "▁ x", "a▁▁ b ▁", "▁"]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 200)), "doc_id long, text string"))
    texts = {r[0]: r[1] or "" for r in docs.collect()}
    for r in tokens.count_tokens(docs, model).collect():
        assert (r["n_tokens"], r["n_bytes"]) == (len(encode(texts[r["doc_id"]])), len(texts[r["doc_id"]].encode()))
        assert r["over_limit"] == (r["n_tokens"] > 4096)


def test_top_k_equals_brute_force_with_ties(spark):
    x = np.random.default_rng(1).integers(-9, 9, (700, 6))
    table = spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(x)], "id long, vector array<long>")
    got = defaultdict(list)
    for r in nearest.top_k(table, table.where("id % 9 = 0"), k=7, block=30).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 700, 9):
        scores = x @ x[q]
        assert got[q] == [(i, scores[i]) for i in sorted(range(700), key=lambda i: (-scores[i], i)) if i != q][:7]
    assert nearest.top_k(table.where("id < 3"), table.where("id = 0"), k=7).count() == 2
    assert nearest.top_k(table, table.where("false")).count() == 0


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_pseudonyms_keep_format_validity_and_links(spark):
    # invented values of each kind; the last card and address are invalid on purpose
    text = "Card 4111 1111 1111 1111, mail ann.lee@mail.example.com, host 10.20.30.40. Born 1984-02-29, paid 03.11.2021; call +1 (202) 555-0143! IBAN DE89 3704 0044 0532 0130 00 ok 4111111111111112 300.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, "again 10.20.30.40 and 4111 1111 1111 1111"), (3, None), (4, ""), (5, "no 12 numbers")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in pii.pseudonymise(docs, "k").collect()}
    new = out[1]["text"]
    assert out[1]["pii_kinds"] == ["card", "email", "ip", "date", "date", "phone", "iban"]
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s)))
    found = re.fullmatch(r"Card ([\d ]{19}), mail (\S+)@mail.example.com, host ([\d.]+)\. Born (\S+), paid (\S+); call (\+1 .{14})! IBAN (DE[\d ]+) ok 4111111111111112 300.1.1.1", new)
    assert found and luhn(found[1].replace(" ", "")) and found[1] != "4111 1111 1111 1111"
    assert shape(found[2]) == "aaa.aaa" and all(int(o) < 256 for o in found[3].split("."))
    account = found[7].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert np.datetime64(found[4]) and found[4] != "1984-02-29"
    assert out[2]["text"] == f"again {found[3]} and {found[1]}"
    assert out[3]["text"] is None and out[4]["text"] == "" and out[5]["text"] == "no 12 numbers" and out[5]["pii_count"] == 0


def test_phone_numbers_in_any_grouping_and_month_first_dates_are_replaced(spark):
    # invented numbers and dates
    phones = ["+49 30 12345678", "+49 170 1234567", "0044 20 7946 0958", "011 44 20 7946 0958", "+49 (0)30 12345678", "+33 1 23 45 67 89", "030 12345678", "(030) 12345678", "1-800-555-0143", "98765 43210", "+4930123456"]
    plain = ["52.12345678", "4111 1111 1111 1112", "31/31/1980", "300.400.500.600", "(12345678)", "12345678"]
    rows = [*enumerate(phones), *enumerate(plain, 50), (90, "12/31/1980"), (91, "+49 170 1234567 1000 EUR")]
    docs = spark.createDataFrame([(i, f"It is {t}, yes") for i, t in rows], "doc_id long, text string")
    out = {r["doc_id"]: r for r in pii.pseudonymise(docs, "k").collect()}
    shape = lambda s: re.sub("[0-9]", "9", s)
    for i, t in rows:
        kinds, new = out[i]["pii_kinds"], out[i]["text"][6:-5]
        assert (kinds, shape(new)) == ([] if 50 <= i < 90 else ["date"] if i == 90 else ["phone"], shape(t)), t
        assert (new == t) == (50 <= i < 90), t
    assert int(out[90]["text"][6:8]) <= 12 and out[91]["text"].endswith(" 1000 EUR, yes")


def test_other_numbers_stay_and_one_phone_number_has_one_pseudonym(spark):
    # invented numbers
    plain = ["1914-1918", "10 000 000 euros", "pages 1234-1267", "ISSN 1234-5679", "12 34 56 78", "10 000 000 000 000", "sizes 38 39 40 41"]
    ways = ["+1 202 555 0143", "+1 (202) 555-0143", "+12025550143", "001 202 555 0143"]
    cued = ["tel. 555 01 43 22", "fax: 12345678"]
    docs = spark.createDataFrame(list(enumerate([*plain, *ways, *cued, "x@" + "a." * 50_000 + "a"])), "doc_id long, text string")
    out = [r["text"] for r in pii.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert out[:7] == plain
    numbers = {re.sub("^00", "", re.sub("[^0-9]", "", t)) for t in out[7:11]}
    assert len(numbers) == 1 and numbers != {"12025550143"}
    assert all(a != b and re.sub("[0-9]", "9", a) == re.sub("[0-9]", "9", b) for a, b in zip(out[11:13], cued))
    assert out[13].endswith("a.a.a")
    with pytest.raises(ValueError):
        pii.pseudonymise(docs, "")


def test_permutation_is_one_to_one(spark):
    out = spark.range(1000).select(pii.permute(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("p")).distinct()
    assert out.where(F.col("p").rlike("^[0-9]{3}$")).count() == 1000


def test_near_duplicates_equal_brute_force(spark, documents):
    base = [prose(500 + i, 200).split() for i in range(4)]
    rows = [(1000 + 50 * g + k, " ".join(w if (j * 7 + k) % 200 >= k // 2 else "changed" + str(k) for j, w in enumerate(text))) for g, text in enumerate(base) for k in range(25)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r[0]: r[1] for r in docs.collect()}

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()

    own, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in own:
        for b in own:
            if a < b and own[a].keys() & own[b].keys():
                every = sorted(own[a].keys() | own[b].keys())
                x, y = (np.array([1 + np.log(own[i][e]) if e in own[i] else 0 for e in every]) for i in (a, b))
                exact = sum(1 / np.maximum(x / x[d], y / y[d]).sum() for d in np.flatnonzero((x > 0) & (y > 0)))
                assert exact == pytest.approx(near_duplicates.probability_jaccard(x, y))
                if exact >= 0.8:
                    parent[max(root(a), root(b))] = min(root(a), root(b))
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count() and {r["doc_id"]: r["class_id"] for r in got} == {i: root(i) for i in texts}


def test_texts_of_one_bucket_but_two_classes_are_compared(spark):
    buckets = spark.createDataFrame([(k, i) for k, ids in {1: [1, 2, 3, 4, 5], 2: [1, 2, 3], 3: [6, 7], 4: [4, 5]}.items() for i in ids], "key long, id long")
    classes = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (8, 4)], "node long, component long")
    first, other = (np.random.default_rng(i).integers(0, 256, near_duplicates.FINE).astype(np.uint8) for i in (1, 2))
    texts = near_duplicates.crossing_texts(buckets, classes)
    marks = {i: bytes(first if i < 6 else other) for i in range(1, 9)}
    paired = lambda: sorted(map(tuple, near_duplicates.crossing_pairs(texts, spark.createDataFrame(list(marks.items()), "id long, marks binary")).collect()))
    every = [(1, 4), (1, 5), (2, 4), (2, 5), (3, 4), (3, 5), (4, 5), (6, 7)]
    assert paired() == every
    # a text that agrees with the others in half of its registers only is not compared
    marks[5] = bytes(np.where(np.arange(near_duplicates.FINE) % 2, first, other))
    assert paired() == [p for p in every if 5 not in p]


def test_passages_are_found_with_edits_and_in_part(spark, documents):
    item, short = prose(900, 40), prose(901, 6)
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "tiny")], "item_id long, text string")
    edited = item.replace("a", "", 4).upper()
    half = " ".join(item.split()[10:34])
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {item}! {prose(2, 50)}"), (2, edited), (3, half), (4, f"x {short}"), (5, " ".join(reversed(item.split()))), (6, "tiny"), (7, None), (8, ""), (1, item)], "doc_id long, text string")
    found = decontamination.find_passages(docs.union(documents.select(F.col("doc_id") + 100, "text")), benchmark, block_bytes=100)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 2)}
    assert decontamination.find_passages(docs, benchmark.where("false")).count() == 0


def test_quotes_are_found_wherever_in_the_item_they_start(spark):
    item = prose(910, 60)
    docs = spark.createDataFrame([(a, f"{prose(a, 9)} {item[a : a + 100]} {prose(a + 1, 9)}") for a in range(len(item) - 99)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, item), (2, prose(911, 60))], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(a, 1) for a in range(len(item) - 99)}


def test_identity_terms_do_not_decide_toxicity(spark):
    # made-up sentences in which toxic labels happen to come with one group's name
    rows = [(f"{prose(i, 30)}. The {'gay' if i % 2 else 'tall'} man is {'a moron' if i % 2 else 'kind'}. {prose(i + 900, 9)}", i % 2) for i in range(300)]
    rows += [(f"{prose(i, 30)}. A moron.", 1) for i in range(300, 360)] + [(prose(i, 30), 0) for i in range(360, 420)]
    training = spark.createDataFrame(rows, "text string, label int")

    def gap(**options):
        known, intercept, weights = toxicity.fit_toxicity(training, **options)
        import pyarrow as pa

        texts = pa.array(["the gay man is kind", "the man is kind", "he is a moron"])
        (_, _, text, place), = toxicity.present(texts, known)
        return intercept + np.bincount(text, weights[place], 3)

    plain, fair = gap(fairness=0.0), gap(fairness=50.0)
    assert fair[0] - fair[1] < 0.5 * (plain[0] - plain[1]) and fair[0] < 0 < fair[2]


def test_classifiers_return_every_row_and_survive_odd_tables(documents, labels):
    for score in (quality.score_quality, toxicity.score_toxicity):
        for docs, known in ((documents, labels), (documents, labels.where("false")), (documents, labels.where("quality = 1 and toxic = 1")), (documents.where("false"), labels)):
            rows = score(docs, known).collect()
            assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
            assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)


def test_quality_rules_tell_junk_from_prose(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = quality.score_quality(docs.drop("quality"), docs.select("doc_id", "quality")).where("held_out").join(docs, "doc_id")
    assert out.where("predicted = quality").count() == out.count() > 50


def test_languages_are_told_apart_and_strange_text_is_rejected(spark):
    # invented languages with syllables of their own
    kinds = {"aa": ["ban", "lor", "mik", "ta"], "bb": ["éxu", "zwo", "pyf", "gra"]}
    text = lambda lang, i: " ".join("".join(np.random.default_rng(i + k).choice(kinds[lang], 3)) for k in range(30))
    rows = [(i, text(lang, i), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]] + [(200, None, "aa"), (201, "12 !?", "bb"), (202, "qqq jjj vvv hhh", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in language.identify_languages(docs, learn=F.col("doc_id") % 4 != 2).collect()}
    assert sum(out[i]["lang_pred"] == lang for i, _, lang in rows[:120]) >= 117
    assert [out[i]["lang_pred"] for i in (200, 201, 202)] == ["und"] * 3
    assert language.identify_languages(docs, learn=F.lit(False)).where("lang_pred = 'und'").count() == 123


def test_operators_take_empty_tables(spark, documents):
    none = documents.where("false")
    assert mixing.mix_sources(none).count() == sharding.shard_documents(none).count() == near_duplicates.near_duplicates(none).count() == pii.pseudonymise(none, "k").count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, documents, labels, tmp_path):
    import corpus_pipeline

    plain = documents.select("doc_id", "text", "lang", "source")
    plain.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(7, 27))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, plain, str(tmp_path))
    assert {r[0] for r in plain.select("doc_id").collect()} - {r[0] for r in clean.select("doc_id").collect()} == {7}
    unique = corpus_pipeline.drop_near_duplicates(spark, plain, str(tmp_path))
    assert unique.count() == plain.count() - 1 and unique.columns == plain.columns
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*plain.columns, "shard"] and out.count() > 0
