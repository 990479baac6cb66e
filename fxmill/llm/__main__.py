"""Run one corpus job on a folder of tables, and show or save its result."""

import argparse
from collections.abc import Sequence

from fxmill.llm.backoff import score_by_corpus
from fxmill.llm.block_naming import find_exact_copies
from fxmill.llm.jaccard_join import find_near_copies
from fxmill.llm.language_id import identify_languages
from fxmill.llm.lexical_search import search_benchmark
from fxmill.llm.licenses import scan_licenses
from fxmill.llm.mixing import plan_source_mix
from fxmill.llm.quality import classify_quality
from fxmill.llm.spot_signatures import group_by_fingerprint
from fxmill.llm.token_alignment import align_documents
from fxmill.llm.tokenizing import tokenize_documents
from fxmill.llm.toxicity import classify_toxicity
from fxmill.llm.warc import archive_pages
from fxmill.session import start_session
from fxmill.workspace import discarding_intermediates

JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        identify_languages,
        classify_quality,
        classify_toxicity,
        score_by_corpus,
        scan_licenses,
        find_exact_copies,
        find_near_copies,
        group_by_fingerprint,
        plan_source_mix,
        search_benchmark,
        tokenize_documents,
        align_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fxmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; omit under spark-submit",
    )
    parser.add_argument(
        "--archive",
        help="the folder for the WARC files of archive_pages; a new one by default",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    options = parser.parse_args(argv)
    if options.archive and JOBS[options.job] is not archive_pages:
        parser.error("only archive_pages writes an archive")

    job_args = [options.archive] if options.archive else []
    with discarding_intermediates():
        result_df = JOBS[options.job](
            start_session(options.cores), options.data, *job_args
        )
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
