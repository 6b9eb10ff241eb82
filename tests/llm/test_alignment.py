"""Token alignment against a plain version, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wearframe.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts):
    """(groups, links) of each text, from the character positions up."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    to_byte = alignment.byte_of_character()
    out = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(to_byte[c] for c in a_model.id_to_token(i)))
             for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != data for side in (a, b)):
            out.append(("", []))
            continue
        owner = [[i for i, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        links = sorted(set(zip(*owner)))
        groups, group = [], ([], [])
        for at in range(len(data)):
            for own, side, ids in zip(owner, (a, b), group):
                if at + 1 == len(data) or own[at + 1] != own[at]:
                    ids.append(side[own[at]][0])
            if at + 1 == len(data) or all(own[at + 1] != own[at] for own in owner):
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
        out.append((";".join(groups), [(a[i][0], b[j][0]) for i, j in links]))
    return out


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 300])
def test_alignment_equals_a_plain_version(spark, block_bytes):
    rng = random.Random(8)
    words = ["the", "Über", "naïve", "quick-", "12345", "\n", "  ", "你好世界", "🙂", "é", "tokenization", "<s>",
             "<|endoftext|>", "don't", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "a▁b", "same text", "same text", "x" * 3000, " 　", " \n \n"]
    expected = plain_alignment(texts)
    counts = Counter(pair for _, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(None if i == 3 else i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block int").repartition(3)
    rows = {r.doc_id: r for r in alignment.align_tokenizers(
        docs, BYTE_LEVEL, PIECES, block_bytes=block_bytes).collect()}
    assert len(rows) == len(texts)
    for i, (groups, links) in enumerate(expected):
        r = rows[None if i == 3 else i]
        assert r.groups == groups, texts[i]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links)), texts[i]
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        assert (r.n_groups, r.n_a, r.n_b) == (
            len(sides), sum(len(a.split(",")) for a, _ in sides), sum(len(b.split(",")) for _, b in sides))


def test_merge_path_puts_equal_values_of_the_left_first():
    rng = np.random.default_rng(1)
    left, right = np.sort(rng.integers(0, 30, 25)), np.sort(rng.integers(0, 30, 40))
    order = sorted([(v, 0) for v in left] + [(v, 1) for v in right])
    taken = np.cumsum([0] + [side == 0 for _, side in order])
    assert alignment.merge_path(left, right, np.arange(66)).tolist() == taken.tolist()


@pytest.mark.parametrize("piece_ends", [1, 2, 7, 1000])
def test_pieces_of_a_merge_join_up(piece_ends):
    rng = np.random.default_rng(2)
    a, b = (np.append(np.sort(rng.choice(199, n, replace=False)) + 1, 200) for n in (60, 90))
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    overlap = np.minimum(a[:, None], b) > np.maximum(starts_a[:, None], starts_b)
    parts = [np.concatenate(p) for p in zip(*alignment.merge_ends(a, b, piece_ends))]
    assert sorted(zip(parts[0], parts[1])) == list(zip(*np.nonzero(overlap)))
    assert a[parts[2]].tolist() == b[parts[3]].tolist() == sorted(set(a) & set(b))


def test_alignment_of_no_documents(spark):
    assert alignment.align_tokenizers(
        spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).count() == 0
    blank = alignment.align_tokenizers(spark.createDataFrame([(1, None)], "doc_id long, text string"), BYTE_LEVEL, PIECES)
    assert tuple(blank.first()) == (1, 0, 0, 0, 0, "", 0, 0)


def test_white_space_beyond_the_faster_encoder():
    text = " " * 1_200_000 + "end"
    found = alignment.align_block([text, "end"], alignment.byte_level_vocabulary(BYTE_LEVEL),
                                  alignment.piece_vocabulary(PIECES))
    assert found["n_a"][0] > 1_000_000 and found["n_links"][0] == found["n_a"][0] + found["n_b"][0] - found["n_groups"][0]
