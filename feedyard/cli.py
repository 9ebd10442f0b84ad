"""Command line for the batch jobs, for ``spark-submit`` or ``python -m feedyard.cli``.

    python -m feedyard.cli cleanse  <feed files>   <output folder>
    python -m feedyard.cli enrich   <table folder> <output folder>
    python -m feedyard.cli sales    <table folder> <output folder>

Database connection details come from the session settings ``feedyard.jdbc.*``.
"""

from __future__ import annotations

import argparse

from feedyard.plans import insurance, retail
from feedyard.session import build_session
from feedyard.sources.jdbc import JdbcTarget
from feedyard.sources.tables import read_table


def main(argv=None) -> None:
    """Run one batch job with input and output locations from the command line."""
    parser = argparse.ArgumentParser(prog="feedyard")
    parser.add_argument("job", choices=["cleanse", "enrich", "sales"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "cleanse":
        insurance.run_feed_cleanse_files(spark, args.input, args.output)
    elif args.job == "enrich":
        insurance.run_enrichment(spark, args.input, args.output)
    else:
        retail.run_sales_report(spark, read_table(spark, args.input, "retail_customers"),
                                read_table(spark, args.input, "retail_txns"), JdbcTarget.from_session(spark),
                                args.output)


if __name__ == "__main__":
    main()
