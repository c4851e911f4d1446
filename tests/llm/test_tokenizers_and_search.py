"""Byte-pair encoding, token alignment and ranked search against the libraries and plain versions of each."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riskflow.llm import alignment, byte_pairs
from riskflow.llm.ranked_search import Heap, Shard, search_documents, terms

# Made-up texts with white space, rare letters and the names of special tokens.
ODD_TEXTS = [None, "", " ", "a", "▁x", "hello hello", "it's <|endoftext|> <s>", "naïve 汉字 \n\n  tabs\t!", "z" * 3000, "࢏՘x", " " * 300]


def random_texts(alphabet, count, longest, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def table(spark, texts, **more):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("same", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    texts = ODD_TEXTS + random_texts("abcdest'  \n\t.01Äé汉 ", 400, 60) + random_texts("ab", 5, 4000) + ["hello hello"]
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(table(spark, texts), path), path)
    rows = {r["doc_id"]: r for r in decoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]).decode() == (text or "")


def test_long_texts_are_cut_only_between_pieces(folder, monkeypatch):
    encoder = byte_pairs.Encoder(byte_pairs.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), {})
    texts = random_texts("ab  \n.'s1", 200, 200)
    whole = [encoder.encode(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "STRETCH", 7)
    assert [encoder.encode(t) for t in texts] == whole


def test_merge_path_pieces_give_every_overlap():
    pick = random.Random(2)
    for _ in range(500):
        end = pick.randint(1, 40)
        a, b = (sorted({*pick.sample(range(1, end + 1), pick.randint(1, end)), end}) for _ in "ab")
        in_a, in_b, both = alignment.overlaps(np.array(a), np.array(b), work=pick.randint(1, 7))
        wanted = [(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        assert sorted(zip(in_a.tolist(), in_b.tolist())) == wanted
        assert both.sum() == len({*a} & {*b})


def test_ranks_encode_like_the_tokenizer_file_of_the_same_vocabulary(folder):
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ours = alignment.Tokenizers(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    texts = [t for t in ODD_TEXTS if t and "▁" not in t] + random_texts("abcdest'  \n\t.01Äé汉", 300, 60, seed=5)
    for text, tokens in zip(texts, ours.encode(texts)[0]):
        assert tokens.tolist() == (library.encode(" " + text, add_special_tokens=False).ids if text else [])


def aligned_plainly(texts, tokenizers):
    """Every text's counts and groups by comparing all its tokens with each other."""
    rows, links = [], []
    for text in texts:
        a, b = ([], []) if not text else (side[0].tolist() for side in tokenizers.encode([text]))
        ends = [np.cumsum(size[tokens]).tolist() if tokens else [] for size, tokens in ((tokenizers.a_size, a), (tokenizers.b_size, b))]
        groups, i, j = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            i2, j2 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        met = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max([0, *ends[0]][i], [0, *ends[1]][j]) < min(ends[0][i], ends[1][j])]
        rows.append([len(a), len(b), len(groups), len(met), ";".join(groups)])
        links.append(met)
    held = Counter(pair for met in links for pair in {*met})
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    return [[*row, sum(held[p] == most[p[0]] for p in met), sum(held[p] for p in met)] for row, met in zip(rows, links)]


@pytest.mark.parametrize("common", [1 << 20, 7])
def test_groups_and_link_counts_equal_a_plain_comparison(spark, folder, common):
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    texts = [t[:300] if t else t for t in ODD_TEXTS] + random_texts("abc é汉\n.,1 ", 60, 60) + ["hello hello"]
    found = alignment.link_support(alignment.align_tokens(table(spark, texts), *paths), alignment.vocabulary_size(paths[1]), table=common)
    rows = [[r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")] for r in found.orderBy("doc_id").collect()]
    assert rows == aligned_plainly(texts, alignment.Tokenizers(*paths))
    assert rows[4][0] == 0  # the piece mark itself isn't spelled out by the piece vocabulary


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def searched_plainly(documents, queries, k=10):
    """The best documents of each query by scoring every document for every term."""
    plain = lambda text: [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORD.findall(text or "")]
    held = {i: Counter(plain(text)) for i, text in documents if plain(text)}
    words = {i: sum(c.values()) for i, c in held.items()}
    df = Counter(term for c in held.values() for term in c)
    rows = []
    for query, text in queries:
        scores = {}
        for term in {*plain(text)}:
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1)))
            for i, c in held.items():
                if c[term]:
                    m = 10 + 90 * words[i] * len(held) // sum(words.values())
                    scores[i] = scores.get(i, 0) + weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return rows


def test_ranked_search_equals_scoring_every_document(spark):
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(300)] + ["É", "Straße", "Ab1", "汉字"]
    text = lambda longest: " ".join(pick.choice(words) for _ in range(pick.randint(0, longest)))
    documents = [(i, None if i % 50 == 0 else text(40)) for i in range(900)]
    documents += [(1000 + i, documents[7][1]) for i in range(30)]
    queries = [(i, text(12)) for i in range(40)] + [(98, None), (99, "unheard-of")]
    tables = [spark.createDataFrame(rows, f"{name} long, text string, score string") for name, rows in (("doc_id", [(*d, "x") for d in documents]), ("item_id", [(*q, "x") for q in queries]))]
    for block_bytes in (1 << 22, 300):
        found = search_documents(tables[0].repartition(3), tables[1], block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect())) == searched_plainly(documents, queries)
    assert search_documents(tables[0].limit(0), tables[1]).count() == 0
    assert search_documents(tables[0], tables[1].limit(0)).count() == 0


def test_small_blocks_and_shards_lose_no_match(monkeypatch):
    """Blocks of four postings and shards of fifty documents, so that thresholds and block maxima reject most."""
    monkeypatch.setattr("riskflow.llm.ranked_search.BLOCK", 4)
    pick = np.random.default_rng(4)
    n, sizes = pick.integers(5, 50, 600), pick.integers(0, 12, 600)
    held = [np.sort(pick.choice(60, size, replace=False, p=np.arange(60, 0, -1) / 1830)) for size in sizes]
    times = [pick.integers(1, 5, size) for size in sizes]
    weight, corpus = pick.integers(1, 9000, 60), (600, int(n.sum()))
    norm = 10 + 90 * n * 600 // corpus[1]
    heap, queries = Heap(50, 5), [pick.choice(60, 9, replace=False) for _ in range(50)]
    for at in range(0, 600, 50):
        part = slice(at, at + 50)
        shard = Shard(n[part], sizes[part], np.concatenate(held[part]), np.concatenate(times[part]).astype(np.int64), 60, corpus)
        for q, query in enumerate(queries):
            found, score = shard.search(query, weight, 5, heap.least(q))
            heap.add(q, (found + at).tolist(), score.tolist())
    for q, query in enumerate(queries):
        scores = [sum(int(weight[t]) * (10**9 * int(c) // (1000 * int(c) + 8 * int(norm[d]))) for t, c in zip(held[d], times[d]) if t in query) for d in range(600)]
        best = sorted((-s, d) for d, s in enumerate(scores) if s > 0)[:5]
        assert heap.found[q] == ([d for _, d in best], [-s for s, _ in best])


def test_terms_lower_only_ascii_capitals():
    assert terms("Ab-1É_ß\x00x") == ["ab".encode(), "1É".encode(), "ß".encode(), b"x"]
    assert terms(None) == []
