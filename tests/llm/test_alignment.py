"""Token alignment against plain loops over every link."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchledger.llm import alignment
from batchledger.llm.alignment import score_alignment
from batchledger.llm.encoders import ByteBpe, byte_alphabet

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The alignment of unquestionably different tokenizations.", "the  the\n\tthe", None, "", " ", "naïve 日本語テキスト 🙂🙂",
    "<|endoftext|> <s> </s> <unk> <0x41>", "a ▁ b", "x" * 5000, "The alignment of different things.", "\x00\x07  　 é",
    "don't DON'T 12345 1234567 ***$$$", " " * 12000 + "end", "The alignment of different things.",
]


@pytest.fixture(scope="module")
def models():
    byte_bpe = Tokenizer.from_file(PATHS[0])
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(model_file=PATHS[1])


def groups_of(text, models):
    """Lists of (A ids, B ids), or none if the bytes differ."""
    byte_bpe, pieces = models
    alphabet = byte_alphabet()
    a = byte_bpe.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(alphabet[c] for c in byte_bpe.id_to_token(n)) for n in a]
    bytes_b = [
        bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n) else pieces.id_to_piece(n).replace("▁", " ").encode() for n in b
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    found, done = [], [0, 0]
    place = [0, 0]
    while done[0] < len(a) or done[1] < len(b):
        group = [], []
        while not group[0] or place[0] != place[1]:
            side = int(place[1] < place[0])
            ids, spelled = ((a, bytes_a), (b, bytes_b))[side]
            group[side].append(ids[done[side]])
            place[side] += len(spelled[done[side]])
            done[side] += 1
        found.append(group)
    return found


def brute_force(texts, models):
    aligned = [groups_of(t or "", models) for t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    counts = Counter(pair for held in links for pair in held)
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    rows = {}
    for n, (groups, held) in enumerate(zip(aligned, links)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows[n] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), held.total(),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(times for (x, y), times in held.items() if counts[x, y] == highest[x]),
            sum(times * counts[pair] for pair, times in held.items()),
        )
    return rows


@pytest.mark.parametrize("block, links", [(4 << 20, 1 << 22), (100, 3)])
def test_like_brute_force(spark, models, monkeypatch, block, links):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", links)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    found = {row[0]: tuple(row)[1:] for row in score_alignment(docs, *PATHS).collect()}
    assert found == brute_force(TEXTS, models)
    assert found[2] == found[3] == (0, 0, 0, 0, "", 0, 0)


def test_no_documents(spark):
    assert score_alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_both_encoders_agree(models):
    own = ByteBpe(PATHS[0])
    texts = [t for t in TEXTS if t] + ["".join(chr(n) for n in range(32, 3000)), "a\r\n\r\n  b   c\u0085d"]
    assert own.encode(texts) == [models[0].encode(" " + t, add_special_tokens=False).ids for t in texts]
