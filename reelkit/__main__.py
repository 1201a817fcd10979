"""Command line for the three batch jobs.

    python -m reelkit statistics --film-meta in/film_meta --film-ratings in/film_ratings \\
        --tag-names in/tag_names --tag-links in/tag_links --out out/reports
    python -m reelkit recommender --film-list in/film_list --rating-log in/rating_log --out out/rec
    python -m reelkit sentiment --train in/review_train --test in/review_test --out out/sentiment
    python -m reelkit load --kind rating_log --source in/rating_log --out out/rating_log

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelkit", description="Run a batch job.")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("statistics", help="four leaderboard CSV reports")
    s.add_argument("--film-meta", required=True)
    s.add_argument("--film-ratings", required=True)
    s.add_argument("--tag-names", required=True)
    s.add_argument("--tag-links", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--k", type=int, default=10)
    s.add_argument("--format", default="json")

    r = sub.add_parser("recommender", help="ALS recommendations and similar items")
    r.add_argument("--film-list", required=True)
    r.add_argument("--rating-log", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--rank", type=int, default=50)
    r.add_argument("--iterations", type=int, default=1)
    r.add_argument("--reg", type=float, default=0.1)
    r.add_argument("--seed", type=int, default=42)
    r.add_argument("--k", type=int, default=20)
    r.add_argument("--min-rec-score", type=float, default=0.6)
    r.add_argument("--min-sim-score", type=float, default=0.6)
    r.add_argument("--format", default="csv")

    t = sub.add_parser("sentiment", help="review labels from a bag-of-words forest")
    t.add_argument("--train", required=True)
    t.add_argument("--test", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--vocab-size", type=int, default=5000)
    t.add_argument("--trees", type=int, default=100)
    t.add_argument("--depth", type=int, default=30)
    t.add_argument("--seed", type=int, default=42)
    t.add_argument("--format", default="tsv")
    ld = sub.add_parser("load", help="typed load of one raw source, with quarantine")
    ld.add_argument("--kind", required=True, choices=sorted(jobs.LOADS))
    ld.add_argument("--source", required=True)
    ld.add_argument("--out", required=True)
    ld.add_argument("--format", default=None)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelkit-{args.job}").getOrCreate()
    if args.job == "statistics":
        jobs.statistics_job(
            spark, args.film_meta, args.film_ratings, args.tag_names, args.tag_links,
            args.out, k=args.k, source_format=args.format,
        )
    elif args.job == "recommender":
        jobs.recommender_job(
            spark, args.film_list, args.rating_log, args.out, rank=args.rank,
            max_iter=args.iterations, reg_param=args.reg, seed=args.seed, k=args.k,
            min_rec_score=args.min_rec_score, min_sim_score=args.min_sim_score,
            source_format=args.format,
        )
    elif args.job == "load":
        jobs.load_job(spark, args.kind, args.source, args.out, source_format=args.format)
    else:
        jobs.sentiment_job(
            spark, args.train, args.test, args.out, vocab_size=args.vocab_size,
            num_trees=args.trees, max_depth=args.depth, seed=args.seed,
            source_format=args.format,
        )


if __name__ == "__main__":
    main()
