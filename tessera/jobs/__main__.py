"""Command line: ``python -m tessera.jobs <command> [arguments]``."""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tessera.jobs import batch


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tessera-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args in {
        "inverted-index": ["input", "output"],
        "word-count": ["input", "output"],
        "postings": ["input", "output"],
        "pagerank": ["input", "rounds", "output"],
        "pi-darts": ["input", "output"],
        "pi-random": ["points", "output"],
        "convert-ratings": ["input", "output"],
        "clean-ratings": ["ratings", "output"],
        "ratings-csv": ["ratings", "output"],
        "als-train": ["ratings", "model"],
        "als-tune": ["movies", "ratings", "model", "output"],
        "recommend": ["ratings", "movies", "output"],
        "conversion-train": ["visits", "model"],
        "conversion-score": ["model", "input"],
        "parse-links": ["input", "output"],
        "parse-replies": ["input", "output"],
        "apply-book-changes": ["books", "changes", "output"],
        "decode-images": ["root", "output"],
        "resize-images": ["root", "output"],
    }.items():
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
    ns = parser.parse_args(argv)
    spark = _session(ns.command)
    c = ns.command
    if c == "inverted-index":
        batch.inverted_index(spark, ns.input, ns.output)
    elif c == "word-count":
        batch.word_count(spark, ns.input, ns.output)
    elif c == "postings":
        batch.postings_table(spark, ns.input, ns.output)
    elif c == "pagerank":
        batch.pagerank(spark, ns.input, int(ns.rounds), ns.output)
    elif c == "pi-darts":
        print(batch.pi_from_darts(spark, ns.input, ns.output).first().asDict())
    elif c == "pi-random":
        print(batch.pi_from_random_points(spark, int(ns.points), ns.output).first().asDict())
    elif c == "convert-ratings":
        batch.convert_rating_file(spark, ns.input, ns.output)
    elif c == "clean-ratings":
        batch.clean_ratings(spark, ns.ratings, ns.output)
    elif c == "ratings-csv":
        batch.ratings_csv(spark, ns.ratings, ns.output)
    elif c == "als-train":
        print(json.dumps(batch.als_train(spark, ns.ratings, ns.model)))
    elif c == "als-tune":
        print(json.dumps(batch.als_tune(spark, ns.movies, ns.ratings, ns.model, ns.output), default=str))
    elif c == "recommend":
        batch.recommend_all(spark, ns.ratings, ns.movies, ns.output)
    elif c == "conversion-train":
        print(json.dumps(batch.conversion_train(spark, ns.visits, ns.model), default=str))
    elif c == "conversion-score":
        if ns.input.lstrip().startswith("{"):
            rows = batch.conversion_score(spark, ns.model, record=json.loads(ns.input)).collect()
            print(json.dumps([r.asDict() for r in rows]))
        else:
            batch.conversion_score(spark, ns.model, source=ns.input).show()
    elif c == "parse-links":
        batch.parse_links(spark, ns.input, ns.output)
    elif c == "parse-replies":
        batch.parse_replies(spark, ns.input, ns.output)
    elif c == "apply-book-changes":
        batch.apply_book_changes(spark, ns.books, ns.changes, ns.output)
    elif c == "decode-images":
        print(json.dumps(batch.decode_images(spark, ns.root, ns.output)))
    elif c == "resize-images":
        batch.resize_images(spark, ns.root, ns.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
