"""Token alignment against a plain computation, for whole texts and for texts cut into ranges. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorium.llm import alignment

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sides():
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters = alignment._byte_letters()
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    encode_a = lambda text: a.encode(" " + text, add_special_tokens=False).ids
    return (encode_a, lambda i: bytes(letters[c] for c in a.id_to_token(i))), (b.encode, spell_b)


def tokens_of(text, sides):
    """(id, start, end) of both sides, or None."""
    found = []
    for encode, spell in sides if text else ():
        at, tokens, whole = 0, [], b""
        for i in encode(text):
            whole += spell(i)
            tokens.append((i, at, len(whole)))
            at = len(whole)
        if whole != (" " + text).encode():
            return None
        found.append(tokens)
    return found or None


def by_hand(texts, sides):
    aligned = {}
    for key, text in texts.items():
        tokens = tokens_of(text, sides)
        if tokens:
            a, b = tokens
            ends = sorted({t[2] for t in a} & {t[2] for t in b})
            groups = [([], []) for _ in ends]
            for k, side in enumerate(tokens):
                for i, _, end in side:
                    groups[bisect_left(ends, end)][k].append(str(i))
            groups = ["|".join(map(",".join, group)) for group in groups]
            links, j = [], 0
            for i, s, e in a:
                while b[j][2] <= s:
                    j += 1
                k = j
                while k < len(b) and b[k][1] < e:
                    links.append((i, b[k][0]))
                    k += 1
            aligned[key] = (len(a), len(b), groups, links)
    documents = Counter(pair for *_, links in aligned.values() for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    rows = {}
    for key in texts:
        if key in aligned:
            n_a, n_b, groups, links = aligned[key]
            rows[key] = (n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
        else:
            rows[key] = (0, 0, 0, 0, 0, 0, "")
    return rows


def some_texts():
    rng = random.Random(3)
    bits = ["the ", "cat's", " ", "  ", "\n", "\t", "é", "ß", "日本", "🙂", "é", "12,345", "<|endoftext|>", "</s>", "<0x41>", " ", "▁", "Straße ", "tokenization", ".", "\x00"]
    texts = {0: None, 1: "", 2: " ", 3: "a", 4: "▁", 5: "<s> [INST]"}
    return texts | {k: "".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for k in range(10, 130)}


def test_every_text_is_aligned_as_by_hand(spark, sides, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 300)
    rng = random.Random(5)
    texts = some_texts()
    # Longer than a range and than a joined block of ranges.
    words = ["reading", "Häuser", "a", "naïve,", "x1", "\n\n", "  two", "日本語", "it's"]
    texts[200] = " ".join(rng.choice(words) for _ in range(220_000))
    texts[201] = "y" * 70_000
    texts[202] = texts[200][:200_000] + " ▁ " + texts[200][:9000]
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == by_hand(texts, sides)
    assert alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_repeated_rows_are_documents_of_their_own(spark):
    long = "one two three " * 6000
    docs = spark.createDataFrame([(1, "so it is"), (1, "so it is"), (None, "so it is"), (2, long), (2, long)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_links, r.count_sum) for r in alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()))
    assert [f[0] for f in found] == [0, 1, 1, 2, 2]
    assert found[0][1:] == found[1][1:] == found[2][1:] and found[0][2] == 3 * found[0][1]
    assert found[3] == found[4] and found[3][2] == 2 * found[3][1]


def test_fragments_join_in_any_grouping(sides):
    with open(BYTE_LEVEL, encoding="utf-8") as a, open(PIECES, "rb") as b:
        pair = alignment.Pair(a.read(), b.read())
    rng = random.Random(9)
    for text in [t for t in some_texts().values() if t][:60]:
        tokens = pair.encode([text], [True])[0]
        if tokens is None:
            continue
        ends = [pair.lengths[k][ids].cumsum() for k, ids in enumerate(tokens)]
        size = int(ends[0][-1])
        cuts = [0, *sorted(rng.choices(range(size + 1), k=4)), size]
        fragments = []
        for low, high in zip(cuts, cuts[1:]):
            spans = [np.searchsorted(e, (low, high), "right") for e in ends]
            starts = tuple(int(e[i - 1]) if i else 0 for e, (i, _) in zip(ends, spans))
            fragments.append(pair.fragment(tuple(ids[i:j] for ids, (i, j) in zip(tokens, spans)), starts))
        while len(fragments) > 1:
            k = rng.randrange(len(fragments) - 1)
            fragments[k : k + 2] = [pair.join(*fragments[k : k + 2])]
        joined, whole = pair.join(alignment.START, fragments[0]), pair.close([tokens])[0]
        assert joined.closed.text == whole.text and not len(joined.suffix[0]) and not len(joined.suffix[1])
        assert (joined.closed.pairs == whole.pairs).all() and (joined.closed.times == whole.times).all()
        assert reduce(lambda n, g: n + 1, whole.text.split(b";")[:-1], 0) == joined.closed.n_groups
