"""Token alignment against a plain walk over both sequences."""

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from ledgerframe.llm import alignment
from tests.llm.rows import documents, texts


def plain_groups(first, second, spelled, pieces):
    """Cut the two token sequences of one text wherever both have spelled the same bytes."""
    groups, a, b = [], 0, 0
    while a < len(first):
        ids = [first[a]], [second[b]]
        size = len(spelled[first[a]]) - len(pieces[second[b]])
        a, b = a + 1, b + 1
        while size:
            if size < 0:
                ids[0].append(first[a])
                size, a = size + len(spelled[first[a]]), a + 1
            else:
                ids[1].append(second[b])
                size, b = size - len(pieces[second[b]]), b + 1
        groups.append(ids)
    return groups


def test_groups_and_counts_match_a_plain_walk(spark):
    # Invented texts: control strings, a mark that the second tokenizer reads as a space, other scripts.
    more = ["<|endoftext|> <s> </s><unk>", "a▁b", "日本語 テキスト 🎉", "  two  spaces\n\n\ttab ", "x" * 3000, "don't 1234 O'Neil…", " "]
    rows = texts() + [(100 + k, t, None) for k, t in enumerate(more)]
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.BYTE_BPE}", encoding="utf-8") as f, open(f"{folder}/{alignment.PIECE_BPE}", "rb") as g:
        pair = alignment.Pair(f.read(), g.read())
    reader = Tokenizer.from_file(f"{folder}/{alignment.BYTE_BPE}")
    reader.encode_special_tokens = True

    want, links = [], []
    for key, text, _ in rows:
        first, second = reader.encode(" " + (text or ""), add_special_tokens=False).ids, pair.second.encode(text or "")
        if not text or b"".join(pair.pieces[i] for i in second) != b" " + text.encode():
            first, second = [], []
        groups = plain_groups(first, second, pair.spelled, pair.pieces)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append((key, len(first), len(second), len(groups), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
        links.append([(a[-1], b[-1]) for a, b in groups])
    counts, best = Counter(link for own in links for link in own), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [(*row, len(own), sum(counts[k] == best[k[1]] for k in own), sum(counts[k] for k in own)) for row, own in zip(want, links, strict=True)]

    found = [tuple(r) for r in alignment.aligned_tokens(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert dict((r[0], r[1]) for r in found)[101] == 0
    assert alignment.aligned_tokens(documents(spark).limit(0)).count() == 0
