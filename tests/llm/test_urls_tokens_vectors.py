"""Token alignment, URL rules and whitening against plain versions; all rows are invented here."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashrisk.llm import token_alignment, url_rules, whitening
from tests.llm.conftest import prose

ODD_TEXTS = [None, "", " ", "\n", "  two  spaces ", "a\n \n b", "▁", "a▁b", "<s> <|endoftext|>", "é ① \x00\x1c x", "x" * 3000, prose(3000, 5), *(prose(30, i) for i in range(20)), prose(30, 1)]


@pytest.fixture(scope="module")
def vocabularies():
    return [token_alignment.vocabulary_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, vocabularies):
    """Tokens, groups and links of each text, one step at a time."""
    spelled = [token_alignment.byte_level_encoder(vocabularies[0]).spelled, token_alignment.piece_encoder(vocabularies[1]).spelled]
    tokenizer, pieces = Tokenizer.from_str(vocabularies[0].decode()), SentencePieceProcessor(model_proto=vocabularies[1])
    tokenizer.encode_special_tokens = True
    found = []
    for text in texts:
        ids = [tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if text and any(b"".join(names[i] for i in own) != f" {text}".encode() for names, own in zip(spelled, ids)):
            ids = [[], []]
        ends = [[len(b"".join(names[i] for i in own[: n + 1])) for n in range(len(own))] for names, own in zip(spelled, ids)]
        groups, links, before = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            now = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, own[i:j])) for own, i, j in zip(ids, before, now)))
            links.append((ids[0][now[0] - 1], ids[1][now[1] - 1]))
            before = now
        found.append((*map(len, ids), links, ";".join(groups)))
    return found


def test_alignment_equals_a_plain_one(spark, vocabularies):
    texts = [t[:2000] if t else t for t in ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, a string, n long").repartition(3)
    got = {r["doc_id"]: r for r in token_alignment.alignment_report(docs, *vocabularies).collect()}
    plain = plain_alignment(texts, vocabularies)
    counts = Counter(link for *_, links, _ in plain for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (n_a, n_b, links, groups) in enumerate(plain):
        wanted = [n_a, n_b, len(links), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links), groups]
        assert list(got[i])[1:] == wanted, texts[i]


def test_alignment_of_no_documents(spark, vocabularies):
    assert token_alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).count() == 0


def test_galloping_search_finds_every_place():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, rng.integers(1, 500), rng.integers(0, 90))) for _ in range(2))
        assert (token_alignment.places_in(a, b) == np.searchsorted(a, b)).all()
        at = token_alignment.common_ends(a, b)
        assert (a[at[0]] == np.intersect1d(a, b)).all() and (b[at[1]] == np.intersect1d(a, b)).all()


RULES = {"bad.test/": "block", "bad.test/help/": "allow", "good.test/": "allow"}


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, words string")
    return [r for r in sorted(url_rules.judge_urls(pages, RULES).collect())]


def test_listed_rules_fit_hosts_subdomains_and_paths(spark):
    urls = ["http://Bad.TEST/x?y#z", "ftp://a.bad.test/help/me", "http://notbad.test/", "http://bad.test", "http://bad.test?q=/", None, "", "bad.test/", "x://good.test/a\nb://c/d", "http://É.Test/É", "://"]
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judged(spark, urls)]
    assert found == [
        ("bad.test", "/x", "bad.test/", "block"),
        ("a.bad.test", "/help/me", "bad.test/help/", "allow"),
        ("notbad.test", "/", None, "allow"),
        ("bad.test", "", None, "allow"),
        ("bad.test", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("good.test", "/a\nb://c/d", "good.test/", "allow"),
        ("É.test", "/É", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_mined_rules_carry_over_to_other_hosts(spark):
    listed = [f"http://bad.test/casino/{i}" for i in range(60)] + [f"http://good.test/news/{i}" for i in range(60)]
    others = ["http://new.test/casino/x", "http://new.test/news/x", "http://new.test/casino-news", *(f"http://new.test/shop/{i}" for i in range(40))]
    found = judged(spark, listed + others + listed[:1] * 500)
    verdict = {(r["host"], r["path"]): (r["rule"], r["verdict"], r["words"]) for r in found}
    assert verdict["new.test", "/casino/x"] == (None, "block", ["/casino"])
    assert verdict["new.test", "/news/x"] == (None, "allow", ["/news"])
    assert {v for (host, path), (_, v, _) in verdict.items() if path.startswith("/shop")} == {"allow"}
    assert len(found) == len(listed + others) + 500


def test_no_urls(spark):
    assert judged(spark, []) == []


def as_vectors(spark, rows):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, whitened string").repartition(3)


def test_whitening_equals_a_plain_one(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(5000, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [-float("inf")] * 6]
    found = whitening.whiten(as_vectors(spark, good.tolist() + odd), 4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * len(good) and set(found["n"]) == {len(good)}
    x = np.floor(good.astype(float) * 1024).astype(np.int64) + 100_000
    off = len(x) * x - x.sum(axis=0)
    assert [int(v) for v in found["deviation"][::4]] == (off * off).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(found["whitened"].to_numpy().reshape(-1, 4)), atol=1e-9)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum()) and found["identity_error"].max() < 1e-9


def test_products_are_exact_for_any_size_of_numbers():
    for reach in (1, 2**10, 2**30, 2**45):
        x = np.random.default_rng(reach).integers(-reach, reach, (200, 5)) + reach // 3
        assert (whitening.block_products(x) == x.T.astype(object) @ x.astype(object)).all()


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whiten(as_vectors(spark, [])).count() == 0
    for rows in ([[1.0, 2.0]], [[1.0, 2.0]] * 9, [[1e30, -1e30], [1.0, 2.0], [3.0, 4.0]]):
        found = whitening.whiten(as_vectors(spark, rows)).collect()
        assert len(found) == 2 * len(rows) and all(np.isfinite(r["whitened"]) for r in found)
