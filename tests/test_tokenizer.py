"""Tokenizer jobs against plain-Python statements of the same rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tables import data_dir
from tokenmill.functions.bpe import merge_piece
from tokenmill.functions.text import PRETOKEN_PATTERN
from tokenmill.operators.bpe_train import train_bpe
from tokenmill.operators.tokenize import VocabHandle, decode_ids, encode_texts
from tokenmill.plans import tokenizer
from tokenmill.sources.tables import read_table

# Texts made up for the test: contractions, digits, CJK, Arabic, emoji,
# ideographic and no-break spaces, tabs, runs of newlines and a fake special.
ODD_TEXTS = [
    "Hello world, it's 12345 o'clock!!\n\n\tDon't   stop",
    "東京は　晴れ。  مرحبا بالعالم 😀😀 x y",
    "<|bos|> is text here;   trailing   ",
    "aaaaaaaa bbbb  \r\n  \n\n\n 1,234.5678 ...",
    "",
    " ",
    "I'LL SEE YOU'RE RIGHT we've they'd",
]


def _ranks(base):
    ranks = {}
    for r in pq.read_table(f"{base}/vocab.parquet").to_pylist():
        if r["special_name"] is None:
            ranks.setdefault(r["token_bytes"], r["token_id"])
    return ranks


def _naive_merge(piece: bytes, ranks):
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        best = None
        for i in range(len(parts) - 1):
            r = ranks.get(parts[i] + parts[i + 1])
            if r is not None and (best is None or r < best[0]):
                best = (r, i)
        if best is None:
            break
        i = best[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_pretoken_split_matches_python_regex(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "capped_text string")
    got = {r.pretoken: r.n for r in tokenizer.count_pretokens(df).collect()}
    rx = regex.compile(PRETOKEN_PATTERN)
    want = Counter(p for t in ODD_TEXTS for p in rx.findall(t))
    assert got == dict(want)


def test_encode_matches_naive_merge_and_roundtrips(spark):
    base = data_dir("sf0.001")
    ranks = _ranks(base)
    vocab = VocabHandle(read_table(spark, base, "vocab"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    got = {r.doc_id: list(r.ids) for r in encode_texts(docs, vocab, bos=32759).collect()}
    rx = regex.compile(PRETOKEN_PATTERN)
    for i, t in enumerate(ODD_TEXTS):
        want = [32759] + [x for p in rx.findall(t) for x in _naive_merge(p.encode(), ranks)]
        assert got[i] == want
    enc = encode_texts(docs, vocab).withColumnRenamed("ids", "tokens")
    dec = {r.doc_id: r.text for r in decode_ids(enc, vocab, "tokens", keep=("doc_id",)).collect()}
    assert dec == dict(enumerate(ODD_TEXTS))


def test_encode_agrees_with_tiktoken_on_corpus(spark):
    tiktoken = pytest.importorskip("tiktoken")
    base = data_dir("sf0.001")
    enc = tiktoken.Encoding("check", pat_str=PRETOKEN_PATTERN, mergeable_ranks=_ranks(base), special_tokens={})
    got = {r.doc_id: list(r.ids) for r in tokenizer.bpe_encode(spark, base).collect()}
    texts = {r.doc_id: r.text for r in tokenizer.ingest_corpus(read_table(spark, base, "web_docs"))[0].collect()}
    assert set(got) == set(texts)
    for k, t in texts.items():
        assert got[k] == [32759] + enc.encode_ordinary(t)


def test_roundtrip_is_clean_with_byte_complete_vocab(spark):
    assert tokenizer.roundtrip_check(spark, data_dir("odd")).count() == 0


def test_detokenize_matches_python_decode(spark):
    base = data_dir("odd")
    table = {r["token_id"]: r["token_bytes"] for r in pq.read_table(f"{base}/vocab.parquet").to_pylist()}
    got = {r.seq_id: (r.text, r.n_tokens) for r in tokenizer.detokenize_ingest(spark, base).collect()}
    for r in pq.read_table(f"{base}/token_seqs.parquet").to_pylist():
        t = r["tokens"]
        want = (None, None) if t is None else (b"".join(table[i] for i in t).decode("utf-8", "replace"), len(t))
        assert got[r["seq_id"]] == want


def test_token_bytes_and_stats_match_python(spark):
    import statistics
    base = data_dir("sf0.001")
    rows = pq.read_table(f"{base}/vocab.parquet").to_pylist()
    want = {r["token_id"]: 0 if r["special_name"] is not None
            else len(r["token_bytes"].decode("utf-8", "replace").encode()) for r in rows}
    got = {r.token_id: r.n_bytes for r in tokenizer.token_bytes_table(spark, base).collect()}
    assert got == want
    s = tokenizer.token_bytes_stats(spark, base).first()
    pos = [v for v in want.values() if v > 0]
    assert s.n_special == sum(1 for v in want.values() if v == 0)
    assert (s.min_bytes, s.max_bytes) == (min(pos), max(pos))
    assert s.mean_bytes == pytest.approx(statistics.mean(pos))
    assert s.std_bytes == pytest.approx(statistics.stdev(pos))


def test_merges_from_ranks_matches_python(spark):
    base = data_dir("sf0.001")
    rows = [r for r in pq.read_table(f"{base}/vocab.parquet").to_pylist() if r["special_name"] is None]
    ids = {}
    for r in rows:
        ids.setdefault(r["token_bytes"], r["token_id"])
    want = {}
    for r in rows:
        tid, b = r["token_id"], r["token_bytes"]
        if tid < 256:
            continue
        best = None
        for k in range(1, len(b)):
            lid, rid = ids.get(b[:k]), ids.get(b[k:])
            if lid is None or rid is None or lid >= tid or rid >= tid:
                continue
            key = (max(lid, rid), k)
            if best is None or key < best[0]:
                best = (key, (lid, rid))
        if best:
            want[tid] = best[1]
    got = {r.token_id: (r.left_id, r.right_id) for r in tokenizer.merges_from_ranks(spark, base).collect()}
    assert got == want


def _sequential_bpe(counts, n_merges):
    words = {tuple(w.encode()): n for w, n in counts.items() if len(w.encode()) >= 2}
    merges, nid = [], 256
    for _ in range(n_merges):
        pc = Counter()
        for w, n in words.items():
            for a, b in zip(w, w[1:]):
                pc[(a, b)] += n
        if not pc:
            break
        (a, b), n = min(pc.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
        merges.append((nid, a, b, n))
        nw = Counter()
        for w, c in words.items():
            out, i = [], 0
            while i < len(w):
                if i + 1 < len(w) and w[i] == a and w[i + 1] == b:
                    out.append(nid)
                    i += 2
                else:
                    out.append(w[i])
                    i += 1
            nw[tuple(out)] += c
        words, nid = nw, nid + 1
    return merges


def test_batched_bpe_training_equals_one_merge_at_a_time(spark):
    # Made-up word counts with self pairs, ties and multi-byte characters.
    counts = {"aaaa": 7, "aaa": 3, "banana": 5, "bandana": 4, " the": 9, " then": 6, "thé": 2,
              "😀😀": 2, "abab": 3, "baba": 3, "x": 10, "ll": 4, "lll": 1}
    df = spark.createDataFrame(list(counts.items()), "pretoken string, n long")
    assert train_bpe(df, 30, candidates=64) == _sequential_bpe(counts, 30)
    assert train_bpe(df, 30, candidates=9, chain_symbols=12) == _sequential_bpe(counts, 30)


def test_bpe_train_on_corpus_equals_sequential(spark):
    base = data_dir("sf0.1")
    counts = {r.pretoken: r.n for r in tokenizer.pretoken_counts(spark, base).collect()}
    df = spark.createDataFrame(list(counts.items()), "pretoken string, n long")
    assert train_bpe(df, 40) == _sequential_bpe(counts, 40)


def test_vocabulary_is_learned_in_full(spark):
    assert tokenizer.bpe_train(spark, data_dir("sf0.1")).count() == 32_768


def test_pair_counts_match_python(spark):
    df = spark.createDataFrame([("héllo", 3), ("ll", 2), ("a", 5), ("東京", 1)], "pretoken string, n long")
    got = {(r.left_byte, r.right_byte): r.n for r in tokenizer.pair_count_table(df).collect()}
    want = Counter()
    for w, n in [("héllo", 3), ("ll", 2), ("a", 5), ("東京", 1)]:
        b = w.encode()
        for x, y in zip(b, b[1:]):
            want[(x, y)] += n
    assert got == dict(want)


def test_bits_per_byte_matches_python(spark):
    import math
    base = data_dir("odd")
    nb = {r.token_id: r.n_bytes for r in tokenizer.token_bytes_table(spark, base).collect()}
    seen, acc = set(), {}
    for r in pq.read_table(f"{base}/target_losses.parquet").to_pylist():
        if r["target_id"] == -1 or r["nats"] is None:
            continue
        k = (r["model"], r["step"], r["seq_id"], r["pos"])
        if k in seen:
            continue
        seen.add(k)
        a = acc.setdefault((r["model"], r["step"], r["split"]), [0.0, 0])
        b = nb.get(r["target_id"], 0)
        if b > 0:
            a[0] += r["nats"]
        a[1] += b
    got = {(r.model, r.step, r.split): r for r in tokenizer.bits_per_byte(spark, base).collect()}
    assert set(got) == set(acc)
    for k, (nats, nbytes) in acc.items():
        assert got[k].total_bytes == nbytes
        assert got[k].total_nats == pytest.approx(nats)
        want = math.inf if nbytes == 0 else nats / (math.log(2) * nbytes)
        assert got[k].bpb == pytest.approx(want)


def test_merge_kernel_long_and_short_paths_agree():
    ranks = _ranks(data_dir("sf0.001"))
    for text in ["a" * 300, "ab" * 200, "東京は晴れ" * 40, " " * 500]:
        b = text.encode()
        assert merge_piece(b, ranks) == _naive_merge(b, ranks)


def test_compression_by_language_matches_per_document_encoding(spark):
    base = data_dir("sf0.001")
    from tokenmill.plans import corpus as corpus_jobs

    docs = {r.doc_id: r for r in corpus_jobs.corpus_ingest(spark, base).collect()}
    ids = {r.doc_id: r.n_tokens for r in tokenizer.bpe_encode(spark, base).collect()}
    want = {}
    for doc_id, r in docs.items():
        b, t = want.get(r.lang, (0, 0))
        want[r.lang] = (b + len(r.text.encode("utf-8")), t + ids[doc_id] - 1)
    got = {r.lang: (r.n_bytes, r.n_tokens) for r in tokenizer.compression_ratio(spark, base).collect()}
    assert got == want
    cmp = {r.lang: r for r in tokenizer.tokenizer_compare(spark, base).collect()}
    for lang, (b, t) in want.items():
        assert cmp[lang].n_bytes == b and cmp[lang].ours_tokens == t
        assert cmp[lang].ref_tokens >= t


def test_workers_take_a_few_lists_at_a_time_and_keep_few_encoders():
    from types import SimpleNamespace

    import pyarrow as pa

    from tokenmill.operators import tokenize

    batch = pa.record_batch({"ids": pa.array([[1, 2], None, [3], [4] * 9, [5], []], pa.list_(pa.int32()))})
    parts = [p.column("ids").to_pylist() for p in tokenize.list_slices(iter([batch]), "ids", 3)]
    assert parts == [[[1, 2], None, [3]], [[4] * 9], [[5], []]]
    for key in "abcd":
        tokenize._encoder(key, SimpleNamespace(value={}))
    assert list(tokenize._ENCODERS) == ["c", "d"]
