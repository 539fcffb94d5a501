import random
import re

from tokenmill.llm.secret_scan import checksum, find_secrets, mask_secrets

# All credentials here are made up for the tests.
PAYLOAD = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
TOKEN = f"ghp_{PAYLOAD}{checksum(PAYLOAD)}"
BAD_TOKEN = f"ghp_{PAYLOAD}zzzzzz"
ACCESS = "AKIA" + "Q7" * 8


def plain_search(text):
    """The three unchecked kinds, each by one search over the whole text."""
    text, out = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.I | re.A):
        out += [(m.start(), 0, m.end())] * (len(m[2]) >= 8)
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(out)]


def test_matches_plain_search(documents):
    rng = random.Random(5)
    bits = ["password", "PassWd = ", "secret:", "token", "api_key='", "APIKEY=", "=", ": ", "hunter2hunter2", "short",
            ACCESS, "AKIA", "AKIAQ", "0123456789abcdef" * 2, "abcdef" * 3, " ", "\n", "é", "İ", "世界", "K", '"']
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 25)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "token=" + "a" * 100_000), (1003, "f" * 31), (1003, "f" * 32)]
    got = {(r.doc_id, r.text): [tuple(s) for s in r.secrets if s.kind != "checked"]
           for r in find_secrets(documents(rows)).collect()}
    assert got == {(i, t): plain_search(t) for i, t in rows}


def test_checksum_decides(documents):
    rows = [(1, f"see {TOKEN} here"), (2, f"see {BAD_TOKEN} here")]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(documents(rows)).collect()}
    assert got == {1: [("checked", 4, 4 + len(TOKEN))], 2: []}


def test_masking_keeps_documents(documents):
    rows = [(1, f"世 token={TOKEN} end"), (2, None), (3, "clean"), (4, f"{ACCESS} and {'a' * 40}")]
    masked = mask_secrets(documents(rows))
    assert masked.columns == documents(rows).columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "世 [secret] end", 2: None, 3: "clean", 4: "[secret] and [secret]"}
    assert all(r.n_chars == len(r.text or "") for r in masked.collect())
    assert mask_secrets(documents([])).count() == 0
