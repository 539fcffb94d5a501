import hashlib
import random
import re
from collections import defaultdict

from tokenmill.llm.substring_dedup import remove_repeated_passages
from tokenmill.llm.suffix_dedup import remove_repeated_bytes


def made_up_texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Invented documents that share passages at odd offsets, with copies,
    runs of one word, nulls, blanks and a long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé世", k=rng.randint(1, 7))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.choice([9, 19, 20, 21, 60]))) for _ in range(12)]
    out = []
    for i in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 70)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), " ".join(rng.choices(words, k=rng.randint(0, 30)))]
        out.append((i * 3, rng.choice([" ", "\n", "\t "]).join(parts)))
    out += [(1000 + i, out[i % 3][1]) for i in range(9)]
    return out + [(2000, None), (2001, ""), (2002, " \n "), (2003, "be " * 100), (2004, "x" * 500),
                  (2005, "  ".join(rng.choices(words, k=5000)))]


def passages_left(rows, size=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            if key in seen:
                gone.update(range(i, i + size))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def bytes_left(rows, size=200):
    starts, out = defaultdict(int), {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for _, t in texts:
        for i in range(len(t) - size + 1):
            starts[t[i:i + size]] += 1
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if starts[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        out[d] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_passages_match_brute_force(documents):
    rows = made_up_texts(1)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(documents(rows)).collect()}
    assert got == passages_left(rows)
    hashed = {r.doc_id: r.kept_sha256 for r in remove_repeated_passages(documents(rows), digest_only=True).collect()}
    assert hashed == {k: hashlib.sha256(v[2].encode()).hexdigest() for k, v in got.items()}


def test_bytes_match_brute_force(documents):
    rows = made_up_texts(2)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
           for r in remove_repeated_bytes(documents(rows)).collect()}
    assert got == bytes_left(rows)


def test_repeated_rows_and_an_empty_table(documents):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == [(1, 0), (1, 0), (2, 60)]
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(documents(rows)).collect())
    assert got == [(1, len(text)), (1, len(text)), (2, len(text))]
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_bytes(documents([])).count() == 0
