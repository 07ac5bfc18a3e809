"""Apply one corpus operator to the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from saleslake.llm import queries
from saleslake.session import build_session
from saleslake.sources.scratch import scratch_scope
from saleslake.sources.tables import write_table

COMMANDS = {
    "shard": queries.balanced_shards,
    "language": queries.language_id,
    "dedup-lines": queries.line_chunk_dedup,
    "mix": queries.source_mix,
    "count-tokens": queries.cached_token_counts,
    "contamination": queries.benchmark_contamination,
    "dedup-spans": queries.suffix_array_dedup,
    "personal-data": queries.personal_data,
    "neighbours": queries.nearest_neighbours,
    "near-duplicates": queries.near_duplicates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Exceptions propagate to the caller."""
    parser = argparse.ArgumentParser(prog="saleslake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if query is queries.cached_token_counts:
            subparser.add_argument(
                "--tokenizer-dir", help="without it TOKENIZER_DIR is read"
            )
            subparser.add_argument(
                "--cache-dir", help="where counts are kept between runs"
            )
    options = vars(parser.parse_args(argv))
    name, data_dir, output = (options.pop(key) for key in ("command", "data", "output"))
    spark = SparkSession.getActiveSession() or build_session(f"saleslake.llm {name}")
    with scratch_scope():
        write_table(COMMANDS[name](spark, data_dir, **options), output)


if __name__ == "__main__":
    main()
