"""``python -m platewise.llm JOB DATA_DIR OUT_DIR`` writes a report or a dataset as Parquet."""

import argparse
from collections.abc import Sequence

from platewise.llm import datasets, queries
from platewise.session import build_session

_JOBS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.exact_copies,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.source_mixture,
    queries.packed_sequences,
    queries.hilbert_shards,
    datasets.cleaned_documents,
    datasets.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platewise.llm")
    jobs = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        command = jobs.add_parser(job.__name__, help=job.__doc__)
        command.add_argument("data_dir", help="folder that holds documents.parquet")
        command.add_argument("out_dir", help="new folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(options.job.__name__)
    options.job(spark, options.data_dir).write.parquet(options.out_dir)


if __name__ == "__main__":
    main()
