import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tokenmill.llm.sequence_packing import Encoder, cut, fill_windows, pack_documents, tokenize_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(3)
    bits = ["it's", " ", "  ", "\n", "\n\n", "\t", "a", "Word", "123", "!?", "é", "世界", "　", " ", " ",
            "\u0085", "\x1c", "🙂", "<|endoftext|>", "à", "'ll", "\r\n", "​", "ß"]
    return [None, "", " ", "\n \n"] + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(1500)]


def test_same_ids_as_whole_texts():
    tokenizer, texts = Tokenizer.from_file(FILE), odd_texts()
    ids, offsets = tokenize_texts(pa.array(texts, pa.string()), Encoder(tokenizer))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_windows_are_full_and_gapless():
    rests = np.random.default_rng(1).integers(1, 1024, 3000)
    lengths = np.array(sum((cut(int(n), 1024, i % 16 == 0) for i, n in enumerate(rests)), []))
    where, offset = fill_windows(lengths, 1024)
    rows = defaultdict(list)
    for w, o, n in zip(where, offset, lengths):
        rows[w].append((o, n))
    for parts in rows.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist()
        assert sum(n for _, n in parts) <= 1024
    assert len(rows) <= -(-lengths.sum() // 1024) + 2
    assert fill_windows(np.array([600, 600, 600]), 1024)[0].tolist() == [0, 1, 2]


def test_pieces_rebuild_every_document(documents):
    tokenizer = Tokenizer.from_file(FILE)
    rows = list(enumerate([*odd_texts()[:60], "long text " * 4000])) + [(5, "again"), (5, "again")]
    got = pack_documents(documents(rows), FILE).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc_id, text in rows:
        if doc_id != 5:
            whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert sum((r.ids for r in sorted(pieces[doc_id], key=lambda r: r.start)), []) == whole
            assert {r.doc_tokens for r in pieces[doc_id]} == {len(whole)}
    assert sum(r.length for r in pieces[5]) == sum(r.doc_tokens for r in pieces[5] if r.start == 0)
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(parts[-1]) <= 1024
    assert pack_documents(documents([]), FILE).count() == 0
