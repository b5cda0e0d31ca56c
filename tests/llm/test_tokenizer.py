import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tallyfleet.llm import tokenizer
from tallyfleet.llm.tokenizer.columns import Codec
from tallyfleet.llm.tokenizer.model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_executed_plan

EDGE_CASE_TEXTS = [
    " ",
    "   a  b   ",
    " " * 53 + "x",
    "a▁b ▁",
    "<s> <unk> <0x41>",
    "-" * 3000,
    "𠀀ᚠ\u0378\n",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer.load_model(tokenizer.default_model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer.default_model_path()
    )


def generate_random_texts(alphabet, count=1500):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(count)]


def encode_protobuf_field(field_number, value):
    """Encode a protobuf field. The field number must be below 16."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    size, varint_bytes = len(value), []
    while size > 127:
        size, low_bits = divmod(size, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + value


def build_synthetic_model(model_dir, model_type, extra_pieces=()):
    """Write a synthetic model with NFKC normalization and no byte pieces, and return its path."""
    rng = random.Random(model_type)
    random_pieces = {
        "".join(rng.choices("abc▁", k=rng.randrange(2, 5))) for _ in range(70)
    }
    pieces = [("<unk>", UNKNOWN), ("<s>", CONTROL), *extra_pieces]
    pieces += [(piece, NORMAL) for piece in [*"abcfi▁", *sorted(random_pieces)]]
    model_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_model_proto()
    for piece, piece_type in pieces:
        score = b"\x15" + struct.pack("<f", -rng.randrange(2**10, 2**13) / 2**10)
        model_proto += encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + score
            + encode_protobuf_field(3, piece_type),
        )
    (model_dir / "hand.model").write_bytes(
        model_proto + encode_protobuf_field(2, encode_protobuf_field(3, model_type))
    )
    return str(model_dir / "hand.model")


def test_encode_matches_sentencepiece_on_documents_and_random_text(
    model, library, snapshot
):
    texts = (
        pq.read_table(f"{snapshot}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += generate_random_texts("eeaitn  \n.-=éж漢🙂") + generate_random_texts(
        model.pieces
    )
    codec = Codec(model)
    ids = pa.concat_arrays(
        [codec.encode(pa.array(batch)) for batch in (texts[:500], texts[500:])]
    )
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encodes_long_texts_without_word_boundaries(model, library, snapshot):
    corpus_text = "".join(
        pq.read_table(f"{snapshot}/documents.parquet")["text"].to_pylist()[:60]
    )
    texts = ["a" * 300_000, " " * 50_000, "".join(filter(str.islower, corpus_text))]
    assert Codec(model).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(0)
    candidate_ids = [
        *range(300),
        *[0, 1, 2, 259, 28705] * 20,
        *rng.sample(range(32000), 200),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(1, 9)) for _ in range(3000)]
    assert Codec(model).decode(pa.array(sequences)).to_pylist() == library.decode(
        sequences
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_model_with_normalization_and_no_byte_fallback(tmp_path, kind):
    path = build_synthetic_model(tmp_path, kind)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = generate_random_texts("aaabbbccc   \t\u3000ａﬁ①zé\u0301\x01")
    codec = Codec(tokenizer.load_model(path))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_tokenizer.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference_tokenizer.decode(seq) for seq in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_pieces_can_overlap_and_bypass_normalization(tmp_path, kind):
    user_pieces = [
        "<sep>",
        "<sep>a",
        "p>ab",
        "ababa",
        "▁<m>",
        "ﬁ①",
        "①z",
        "\n",
        "\n\n",
        "q q",
    ]
    path = build_synthetic_model(
        tmp_path, kind, [(piece, USER_DEFINED) for piece in user_pieces]
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = generate_random_texts([*"aaabbbc   ａﬁ①z<", "ab", "<m>", *user_pieces])
    codec = Codec(tokenizer.load_model(path))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_tokenizer.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference_tokenizer.decode(seq) for seq in ids.to_pylist()
    ]


def test_load_model_rejects_unused_pieces(tmp_path):
    with pytest.raises(ValueError, match="no plain"):
        tokenizer.load_model(build_synthetic_model(tmp_path, BPE, [("<sep>", UNUSED)]))


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = tokenizer.encode(
        documents(spark, EDGE_CASE_ROWS + [(None, "no id")]), model
    )
    rows = tokenizer.decode(
        encoded_df.withColumnRenamed("text", "original"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row.text == row.original
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.name == "mine"


def test_invalid_ids_decode_as_unknown_token(spark, model):
    token_ids_df = spark.createDataFrame([([-1, None, 32000],)], "token_ids array<int>")
    assert tokenizer.decode(token_ids_df, model).first().text == " ⁇ " * 3


def test_count_tokens_evaluates_udf_once_without_shuffle(spark, model, snapshot):
    token_counts_df = tokenizer.count_tokens(
        spark.read.parquet(f"{snapshot}/documents.parquet"), model
    )
    plan = get_executed_plan(token_counts_df.filter("n_tokens > 5"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_round_trip_handles_empty_table_and_empty_text(spark, model):
    assert not tokenizer.round_trip(documents(spark, []), model).collect()
    result = tokenizer.round_trip(documents(spark, [(1, "")]), model).first()
    assert (result.token_ids, result.n_tokens, result.lossless) == ([], 0, True)
