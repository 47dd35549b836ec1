"""Command line for the streams.

Each stream reads Parquet files landing in SOURCE and keeps its progress and
state in CHECKPOINT; restarting with the same CHECKPOINT resumes where it
stopped. ``--once`` processes what is present and stops; otherwise a micro-batch
runs every ``--every`` interval until the process is stopped.

    python -m warbler.streaming.run export LANGUAGE SOURCE OUTPUT CHECKPOINT
    python -m warbler.streaming.run ingest SOURCE OUTPUT CHECKPOINT
    python -m warbler.streaming.run dedup SOURCE OUTPUT CHECKPOINT
    python -m warbler.streaming.run bigram-counts LANGUAGE SOURCE LOG CHECKPOINT
    python -m warbler.streaming.run retweets-per-user SOURCE LOG CHECKPOINT
    python -m warbler.streaming.run most-retweeted SOURCE LOG CHECKPOINT
    python -m warbler.streaming.run word-counts SOURCE LOG CHECKPOINT
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from warbler.session import build_session
from warbler.streaming import capture_stream as CS

_WITH_LANGUAGE = {"export", "bigram-counts"}
_NAMES = (
    "export",
    "ingest",
    "dedup",
    "bigram-counts",
    "retweets-per-user",
    "most-retweeted",
    "retweet-delays",
    "word-counts",
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="warbler.streaming.run")
    sub = parser.add_subparsers(dest="stream", required=True)
    for name in _NAMES:
        p = sub.add_parser(name)
        if name in _WITH_LANGUAGE:
            p.add_argument("language")
        p.add_argument("source", help="folder where Parquet files arrive")
        p.add_argument("output", help="output folder or result log")
        p.add_argument("checkpoint")
        p.add_argument("--once", action="store_true", help="process what is present, then stop")
        p.add_argument("--every", default="1 minute", help="micro-batch interval")
        p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"warbler-stream-{args.stream}")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    if args.stream == "word-counts":
        source = CS.read_text_stream(spark, args.source, max_files_per_trigger=args.max_files)
        query = CS.word_counts_stream(source, args.output, args.checkpoint, trigger)
    else:
        source = CS.read_capture_stream(spark, args.source, max_files_per_trigger=args.max_files)
        if args.stream == "export":
            query = CS.export_language_stream(
                source, args.language, args.output, args.checkpoint, trigger
            )
        elif args.stream == "ingest":
            query = CS.ingest_stream(source, args.output, args.checkpoint, trigger)
        elif args.stream == "dedup":
            query = CS.first_copies_stream(source, args.output, args.checkpoint, trigger)
        elif args.stream == "bigram-counts":
            query = CS.bigram_counts_stream(
                source, args.language, args.output, args.checkpoint, trigger
            )
        elif args.stream == "retweets-per-user":
            query = CS.retweets_per_user_stream(source, args.output, args.checkpoint, trigger)
        elif args.stream == "retweet-delays":
            query = CS.retweet_delay_stream(source, args.output, args.checkpoint, trigger)
        else:
            query = CS.most_retweeted_stream(
                source, args.output, args.checkpoint, trigger=trigger
            )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
