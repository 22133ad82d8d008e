"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. All but the last preserve
the schema of `docs`. Each result is materialized to the shared directory, so losing an executor recomputes at most
part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm.boilerplate import remove_boilerplate, was_only_boilerplate
from tunemart.llm.mixing import mix_sources
from tunemart.llm.near_duplicates import drop_near_duplicates
from tunemart.llm.packing import assemble_sequences, pack_chunks
from tunemart.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    build_token_chunks,
)
from tunemart.llm.toxicity import train_toxicity_model
from tunemart.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document that scores as toxic."""
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        model.score(_with_document_struct(docs, "text"))
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select("document.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, preserving mirrored articles, and drop documents left empty."""
    cleaned_df = remove_boilerplate(
        _with_document_struct(docs, "doc_id", "text", "source", without="text"),
        spare_mirrors=True,
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        cleaned_df.filter(~was_only_boilerplate())
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their temperature-scaled weights and return the documents in schedule order."""
    mixed_df = mix_sources(_with_document_struct(docs, "doc_id", "source")).dropna(
        subset="slot"
    )
    return mixed_df.orderBy("slot", "place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and its position in a packed sequence."""
    return pack_chunks(build_token_chunks(docs)).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the last stage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _with_document_struct(
    docs: DataFrame, *input_cols: str, without: str | None = None
) -> DataFrame:
    """Select `input_cols` plus the full row as a `document` struct, so operators cannot overwrite the original columns."""
    document = F.struct("*").withField(without, F.lit("")) if without else F.struct("*")
    return docs.select(*input_cols, document.alias("document"))


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
