"""Tokenizer alignment against comparing all tokens of a text, and corpus counts by hand."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from payscope.llm.alignment import BYTE_VOCABULARY, PIECE_MODEL, coalesce, scored
from payscope.llm.tokenizer import read_vocabulary
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain():
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_MODEL))


def byte_alphabet():
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_tokens(text, plain):
    """Ids and byte ranges of both tokenizers, from the libraries' own token texts."""
    byte_level, pieces = plain
    alphabet = byte_alphabet()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a]
    written = [pieces.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, written)]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return None
    return [(i, sum(map(len, side[:n])), sum(map(len, side[: n + 1]))) for ids, side in ((a, bytes_a), (b, bytes_b)) for n, i in enumerate(ids)], len(a)


TEXTS = [
    "The quick brown fox", "the  quick\n\n brown", "", None, "naïve café 你好 \U0001f600", "a▁b", "<|endoftext|> </s> <unk>",
    " leading", "don't you'll 1234567 !!!???", "\t\ttabs\r\n", "The quick brown fox", "x" * 3000, " " * 2500 + "end", "İstanbul   sep nbsp",
]


def test_figures_match_a_plain_count(spark, plain):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, TEXTS[1])]
    want, links = [], collections.Counter()
    for doc, text in rows:
        found = plain_tokens(text, plain) if text else None
        if not found:
            want.append((doc, 0, 0, 0, [], ""))
            continue
        tokens, n_a = found
        a, b = tokens[:n_a], tokens[n_a:]
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        inside = lambda side, low, high: ",".join(str(t[0]) for t in side if low < t[2] <= high)
        text_of = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts))
        at = {t[2]: t[0] for t in b}
        own = [(t[0], at[t[2]]) for t in a if t[2] in at]
        links.update(own)
        want.append((doc, len(a), len(b), len(cuts), own, hashlib.sha256(text_of.encode()).hexdigest()))
    best = collections.defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    full = [(d, na, nb, g, len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own), sha) for d, na, nb, g, own, sha in want]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(3)
    files = [read_vocabulary(os.path.join(FOLDER, f)) for f in (BYTE_VOCABULARY, PIECE_MODEL)]
    got = [tuple(r)[:8] for r in scored(df, *files).collect()]
    assert sorted(got, key=str) == sorted(full, key=str)
    assert sum(r[1] == 0 for r in full) == 3


def test_overlaps_are_all_that_share_bytes():
    rng = np.random.default_rng(4)
    for _ in range(200):
        size = int(rng.integers(1, 40))
        cuts = [np.unique(np.append(rng.integers(1, size + 1, rng.integers(0, size)), size)) for _ in range(2)]
        group_a, group_b, over_a, over_b = coalesce(*cuts)
        spans = [list(zip([0, *c[:-1]], c)) for c in cuts]
        want = [(i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if a[0] < b[1] and b[0] < a[1]]
        assert list(zip(over_a.tolist(), over_b.tolist())) == want
        assert all(group_a[i] == group_b[j] for i, j in want)
        assert group_a[-1] + 1 == len(set(cuts[0].tolist()) & set(cuts[1].tolist()))


def test_empty_table(spark):
    files = [read_vocabulary(os.path.join(FOLDER, f)) for f in (BYTE_VOCABULARY, PIECE_MODEL)]
    assert scored(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
