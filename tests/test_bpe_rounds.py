"""Learning many merges per round from the chains of the best pairs equals
one-merge-at-a-time BPE on random corpora over tiny alphabets (many ties, self
pairs and chains)."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from test_tokenizer import _sequential_bpe
from tokenmill.operators.bpe_train import apply_merges, cut, learn_merges


def _rounds(counts, n_merges, candidates):
    words = [(list(w.encode()), n) for w, n in counts.items()]
    merges = []
    while len(merges) < n_merges:
        pc = Counter()
        for ids, n in words:
            for pair in zip(ids, ids[1:]):
                pc[pair] += n
        if not pc:
            break
        top = sorted((-n, *pair) for pair, n in pc.items())[:candidates]
        taken = {pair[1:] for pair in top}
        chains = [(chain, n) for ids, n in words for chain in cut(ids, taken)]
        new = learn_merges(chains, top[-1], n_merges - len(merges), 256 + len(merges))
        assert new
        merges += new
        learned = {(a, b): new_id for new_id, a, b, _ in new}
        words = [(apply_merges(ids, learned), n) for ids, n in words]
    return merges


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.text(alphabet="abc d", min_size=1, max_size=12), st.integers(1, 6),
                       min_size=1, max_size=25),
       st.integers(1, 40), st.integers(1, 64))
def test_round_rule_is_exact(counts, n_merges, candidates):
    assert _rounds(counts, n_merges, candidates) == _sequential_bpe(counts, n_merges)
