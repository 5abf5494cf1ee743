"""Tests for the built-in queries' folds, counts and digests against plain Python references."""

import hashlib
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhaul.llm import queries
from tallyhaul.sources.tables import get_table_path
from tests.llm.corpus import documents
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.support import collect_by_key, collect_tuples

# Synthetic documents added to the sample dataset.
EXTRA_DOCUMENTS = {
    -1: None,
    -2: "one <|endoftext|> two",
    -3: "🙂 +1 555 010 0199, 10.0.0.1, a@b.example",
}


@pytest.fixture(scope="module")
def texts(spark, data_root) -> dict[int, str]:
    sample_df = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    return dict(collect_tuples(sample_df, "doc_id", "text")) | EXTRA_DOCUMENTS


@pytest.fixture(scope="module")
def data_dir(spark, data_root, texts, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts.items()).coalesce(2).write.parquet(
        get_table_path(corpus_dir, "documents")
    )
    labels_df = queries.read_table(spark, str(data_root / "sf0.001"), "labels")
    labels_df.write.parquet(get_table_path(corpus_dir, "labels"))
    return corpus_dir


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.language_model_scores, 7, 2), (queries.quality_scores, 5, 0)],
)
def test_holdout_split_uses_crc32_of_doc_id(spark, texts, data_dir, query, folds, fold):
    assert dict(collect_tuples(query(spark, data_dir), "doc_id", "held_out")) == {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in texts
    }


def test_personal_data_report_counts_and_hashes_rule_spans(spark, texts, data_dir):
    report = collect_by_key(queries.personal_data_report(spark, data_dir), "doc_id")
    for doc_id, text in texts.items():
        spans = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            report[doc_id].spans.split("identifier")[0].rstrip(",") == serialized_spans
        )
    assert report[-3].spans == "email:29:40,ip:19:27,phone:2:17"


def test_packing_manifest_checksums_match_reference_token_ids(spark, texts, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    chunks_by_doc = groupby(
        collect_tuples(queries.packing_manifest(spark, data_dir)), lambda row: row[0]
    )
    for (doc_id, chunks), (expected_doc_id, text) in zip(
        chunks_by_doc, sorted(texts.items()), strict=True
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        end = 0
        for _, start, length, checksum, doc_tokens, *_ in chunks:
            assert (doc_id, start, doc_tokens) == (expected_doc_id, end, len(ids))
            assert checksum == zlib.crc32(ids[start : (end := start + length)])
        assert end == len(ids)
