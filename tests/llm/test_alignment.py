"""Token alignment against the tokenizers' own results, compared byte by byte, and the perfect hash by itself."""

import hashlib
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
import sentencepiece
from made_up import texts
from orderlake.llm import alignment
from orderlake.llm.pair_index import build, places
from orderlake.llm.queries import token_alignments
from tokenizers import Tokenizer

# Made-up texts: special tokens' names, odd white space, scripts without spaces, and a mark that the pieces do not keep.
ODD = ["<|endoftext|> </s> <s>", "a  b \n\n  c \t", " ", "\n", "x  y\x1c z", "日本語のテキスト と émoji 🎉🎉", "a▁b plain", "▁", "it's we'll 12345 ...", "é è à ", "\x00\x01"]


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: b for b, c in enumerate(_byte_letters())}
    aligned, total = {}, Counter()
    for i, text in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t, p in ((t, second.id_to_piece(t)) for t in b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            aligned[i] = ([], [], [], [])
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in parts]).tolist() for parts in (bytes_a, bytes_b))
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [(",".join(str(t) for t, e in zip(a, ends_a) if low < e <= high), ",".join(str(t) for t, e in zip(b, ends_b) if low < e <= high)) for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for x, e, p in zip(a, ends_a, bytes_a) for y, f, q in zip(b, ends_b, bytes_b) if max(e - len(p), f - len(q)) < min(e, f)]
        aligned[i] = (a, b, groups, links)
        total.update(links)
    most = Counter()
    for (_, y), n in total.items():
        most[y] = max(most[y], n)
    return {
        i: (len(a), len(b), len(g), len(links), sum(total[x] == most[x[1]] for x in links), sum(total[x] for x in links), hashlib.sha256(";".join("|".join(x) for x in g).encode()).hexdigest() if a else "")
        for i, (a, b, g, links) in aligned.items()
    }


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


@pytest.mark.parametrize("limits", [(1 << 23, 4 << 20), (300, 2000)], ids=["one part", "many parts"])
def test_equals_the_tokenizers(spark, monkeypatch, tmp_path, limits):
    monkeypatch.setattr(alignment, "PART_PAIRS", limits[0])
    monkeypatch.setattr(alignment, "CHUNK_BYTES", limits[1])
    rows = [(i, t) for i, t in texts(120, 5) if t is None or len(t) < 3000] + [(10_000 + i, t) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in token_alignments(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_vectors_sum_as_a_tree(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    pairs = np.arange(1, 50, dtype=np.int64)
    part = spark.sparkContext.broadcast(alignment._Part({b: (build(pairs[pairs % 256 == b]), int(b) - 1) for b in pairs.tolist()}, pairs))
    counted = spark.createDataFrame([(int(p), int(p)) for p in pairs for _ in range(7)], "pair long, n long").repartition(7)
    assert alignment._count_vector(counted, part, 7).tolist() == [7 * int(p) for p in pairs]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, links string")
    assert alignment.aligned_tokens(docs).count() == 0
    found = alignment.aligned_tokens(spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a", "z")], docs.schema)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


def test_places_are_minimal_and_perfect():
    keys = np.array(Random(3).sample(range(1 << 62), 20_000))
    assert sorted(places(build(keys), keys)) == list(range(20_000))
    assert len(places(build(keys[:0]), keys[:5])) == 5
