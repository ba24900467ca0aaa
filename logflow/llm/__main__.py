"""Run a corpus job on a data folder and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from logflow.llm import jobs
from logflow.plans.workspace import working_tables
from logflow.session import session_builder
from logflow.sources.sinks import write_table

JOBS = (
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.license_labels,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.nearest_embeddings,
    jobs.benchmark_contamination,
    jobs.phrase_collocations,
    jobs.spelling_variants,
    jobs.line_token_counts,
    jobs.source_schedule,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="logflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("result_dir", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = session_builder(f"logflow {args.job.__name__}").getOrCreate()
    with working_tables(spark):
        result_df = write_table(args.job(spark, args.data_dir), args.result_dir)
    print(f"{result_df.count()} rows in {args.result_dir}")


if __name__ == "__main__":
    main()
