"""From raw documents to packed training sequences.

The pipeline applies quality filtering, near-deduplication and benchmark decontamination, then
redacts PII, tokenizes and packs the remaining documents. Each stage is written to Parquet and read
back to truncate the lineage. Rerun with `--resume` to continue an interrupted run after its last
completed stage.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All but the last pass extra columns through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyhaul import filesystem
from tallyhaul.llm import decontamination, packing, pii, quality, queries, simhash
from tallyhaul.llm.queries import PACKING_TOKENIZER, read_table, tokenizer_path
from tallyhaul.session import build_session
from tallyhaul.workspace import new_output_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null and blank texts are dropped. Duplicate rows get the same prediction, and a score equal to
    the threshold passes. If the training data lacks either class, all other texts are kept.
    """
    features_df = quality.extract_features(
        queries.prefilter_labelled_documents(spark, sf_dir)
    )
    return queries.train_quality_model(features_df, sf_dir).keep_passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates.

    Null and blank texts form one cluster. Duplicate rows are reduced to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Null and blank texts are kept. Duplicate rows are all kept or all dropped, regardless of id.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders in every document and recompute `n_chars`.

    Null texts stay null and have a null length. Duplicate rows are kept and redacted identically.
    """
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return their chunks with token ids, checksums and sequence positions.

    A null or empty text yields only the EOS token. Each duplicate row is packed separately.
    """
    chunks_df = packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes a new subdirectory of `output_dir`, which defaults to a path in the shared
    directory. Output goes to a staging path and is renamed once complete. With `resume`, existing
    stage outputs are reused as is, so the input must not have changed since they were written.

    Raises:
        FileExistsError: If a stage's output directory exists and `resume` is not set.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not filesystem.exists(spark, path):
            staging_path = f"{path}.draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.publish(spark, staging_path, path)
        elif not resume:
            raise FileExistsError(
                f"{path} exists. Resume that run, or name another folder."
            )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder that gets one new table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume)
