"""Command-line entry points of the streaming routes.

    python -m salesforge.streaming consume --bootstrap-servers HOST:PORT --topic TOPIC \\
        --output-dir DIR --quarantine-dir DIR --checkpoint-dir DIR \\
        [--batch-size 50000] [--flush-interval 30]
    python -m salesforge.streaming produce --bootstrap-servers HOST:PORT --topic TOPIC \\
        --input-dir DIR --checkpoint-dir DIR [--files-per-batch N]
    python -m salesforge.streaming ingest --input-dir DIR --output-dir DIR --checkpoint-dir DIR

``consume`` cleans sales messages into the month/region Parquet store (a micro-batch starts
once ``--batch-size`` messages wait or ``--flush-interval`` seconds have passed);
``produce`` publishes the lines of new CSV drop files as JSON messages; ``ingest`` streams new
CSV drop files straight into the store.  Each runs until stopped; ``--once`` drains what is
there and exits.
"""

from __future__ import annotations

import argparse
import sys

from salesforge.session import build_session
from salesforge.streaming.etl import start_stream_etl
from salesforge.streaming.file_ingest import start_file_ingest
from salesforge.streaming.producer import kafka_sink, start_producer
from salesforge.streaming.sources import kafka_records


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m salesforge.streaming")
    sub = p.add_subparsers(dest="command", required=True)
    consume = sub.add_parser("consume", help="topic to cleaned Parquet")
    consume.add_argument("--bootstrap-servers", required=True)
    consume.add_argument("--topic", required=True)
    consume.add_argument("--output-dir", required=True)
    consume.add_argument("--quarantine-dir", required=True)
    consume.add_argument("--checkpoint-dir", required=True)
    consume.add_argument("--batch-size", type=int, default=50_000)
    consume.add_argument("--flush-interval", type=int, default=30)
    produce = sub.add_parser("produce", help="CSV drop files to a topic")
    produce.add_argument("--bootstrap-servers", required=True)
    produce.add_argument("--topic", required=True)
    produce.add_argument("--input-dir", required=True)
    produce.add_argument("--checkpoint-dir", required=True)
    produce.add_argument("--files-per-batch", type=int)
    ingest = sub.add_parser("ingest", help="CSV drop files to cleaned Parquet")
    ingest.add_argument("--input-dir", required=True)
    ingest.add_argument("--output-dir", required=True)
    ingest.add_argument("--checkpoint-dir", required=True)
    ingest.add_argument("--files-per-batch", type=int)
    for command in (consume, produce, ingest):
        command.add_argument("--once", action="store_true", help="drain available input and exit")
    return p


def main(argv: list[str]) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    if args.command == "consume":
        records = kafka_records(
            spark,
            args.bootstrap_servers,
            args.topic,
            max_offsets_per_trigger=args.batch_size,
            min_offsets_per_trigger=args.batch_size,
            max_trigger_delay=f"{args.flush_interval}s",
        )
        run = start_stream_etl(records, args.output_dir, args.quarantine_dir, args.checkpoint_dir,
                               available_now=args.once)
        run.await_termination()
    elif args.command == "produce":
        query = start_producer(spark, args.input_dir, args.checkpoint_dir,
                               kafka_sink(args.bootstrap_servers, args.topic),
                               max_files_per_trigger=args.files_per_batch, available_now=args.once)
        query.awaitTermination()
    else:
        query = start_file_ingest(spark, args.input_dir, args.output_dir, args.checkpoint_dir,
                                  max_files_per_trigger=args.files_per_batch, available_now=args.once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
