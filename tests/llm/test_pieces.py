import os

import numpy as np
import pytest

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
TEXTS = ODD_TEXTS + [" a  b ", "▁x▁", "<s> </s> <0x41>", " é́ ", "😀" * 5, prose(3, 100)]


def test_equals_the_library_and_covers_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=MODEL)
    docs = documents(spark, TEXTS).selectExpr("*", "array(1) as Piece_ids", "'x' as `a b`")
    for row in pieces.encode_pieces(docs, MODEL).collect():
        text = row.text or ""
        assert row.piece_ids == model.encode(text) and row.decoded == model.decode(row.piece_ids)
        whole = text.encode()
        starts, ends = row.piece_starts, row.piece_ends
        assert starts == [0, *ends[:-1]][:len(starts)] and (ends or [0])[-1] == len(whole)
        for piece, a, b in zip(row.piece_ids, starts, ends, strict=True):
            if not model.is_byte(piece):
                assert model.id_to_piece(piece).replace("▁", " ").strip() == whole[a:b].decode().replace("▁", " ").strip()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_equal_the_library(rule):
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    tool = SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(tool.serialized_normalizer_spec())
    encoder = object.__new__(pieces.Encoder)
    encoder.spec, encoder.map = spec, pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ["ｆｕｌｌ ①  x ", "é́ ﬁn ㌔ ÄÖ", "  ", "", "ガギ ｶﾞ", "a b\tc", *[t for t in TEXTS if t and len(t) < 2000]]:
        codes, source = encoder.normalised(text.encode())
        assert bytes(codes).decode() == tool.normalize(text)
        assert len(source) == len(codes) + 1 or not len(codes)
        assert (np.diff(source) >= 0).all()


def test_empty_table(spark):
    assert pieces.encode_pieces(documents(spark, []), MODEL).collect() == []
