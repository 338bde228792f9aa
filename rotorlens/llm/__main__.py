"""Command-line interface for the text operators: `python -m rotorlens.llm <command> <input>... <output>`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorlens.errors import RotorlensError
from rotorlens.llm.byte_bpe import ByteBpe
from rotorlens.llm.decontamination import decontaminate
from rotorlens.llm.fingerprints import Fingerprinter
from rotorlens.llm.kernels import limit_arrow_batch_size
from rotorlens.llm.language_id import LanguageProfiles
from rotorlens.llm.language_model import LanguageModel
from rotorlens.llm.main_text import BlockLabeller
from rotorlens.llm.near_duplicates import drop_near_duplicates
from rotorlens.llm.prefix_doubling import remove_repeated_bytes
from rotorlens.llm.saved_models import is_saved
from rotorlens.llm.suffix_trees import remove_repeated_words
from rotorlens.llm.warc import write_archives
from rotorlens.session import build_session
from rotorlens.sources.storage import require_path, write_table


def _load_or_fit_model[Model](
    model_cls: type[Model], training: DataFrame, model_dir: str | None
) -> Model:
    """Load the model saved in `model_dir`. If there is none, fit one and save it when a directory is given."""
    spark = training.sparkSession
    if model_dir and is_saved(spark, model_dir):
        return model_cls.load(spark, model_dir)
    model = model_cls.fit(training)
    if model_dir:
        model.save(spark, model_dir)
    return model


def _archive(pages: DataFrame, output: str) -> None:
    """Write pages as compressed WARC archives."""
    write_archives(pages, output)


def _extract_text(pages: DataFrame, output: str, model: str | None) -> None:
    """Extract the main text of each page as a document."""
    extracted_df = _load_or_fit_model(BlockLabeller, pages, model).extract(pages)
    write_table(
        extracted_df.drop("html").withColumnRenamed("page_id", "doc_id"), output
    )


def _identify_language(
    labelled: DataFrame, documents: DataFrame, output: str, model: str | None
) -> None:
    """Predict each document's language using profiles fitted on labelled documents."""
    write_table(
        _load_or_fit_model(LanguageProfiles, labelled, model).identify(documents),
        output,
    )


def _score(
    training: DataFrame, documents: DataFrame, output: str, model: str | None
) -> None:
    """Score documents with a language model fitted on the training documents."""
    write_table(
        _load_or_fit_model(LanguageModel, training, model).score(documents), output
    )


def _deduplicate_documents(documents: DataFrame, output: str) -> None:
    """Keep one document per cluster of near-duplicates."""
    write_table(drop_near_duplicates(documents), output)


def _remove_repeated_bytes(documents: DataFrame, output: str) -> None:
    """Cut strings of 200 bytes that occur more than once."""
    write_table(remove_repeated_bytes(documents).drop("text"), output)


def _remove_repeated_words(documents: DataFrame, output: str) -> None:
    """Cut sequences of 35 words that occur more than once."""
    write_table(
        remove_repeated_words(documents)
        .drop("text")
        .withColumnRenamed("kept_text", "text"),
        output,
    )


def _decontaminate(documents: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Remove passages that match benchmark items, and flag documents with high overlap."""
    write_table(
        decontaminate(documents, benchmark)
        .drop("text")
        .withColumnRenamed("clean_text", "text"),
        output,
    )


def _fingerprint(documents: DataFrame, output: str, model: str | None) -> None:
    """Replace each text with its similarity digest. Digests are only comparable across runs that share a model."""
    write_table(
        _load_or_fit_model(Fingerprinter, documents, model)
        .fingerprint(documents)
        .drop("text"),
        output,
    )


def _tokenize(documents: DataFrame, output: str) -> None:
    """Add token ids and offsets using the vocabulary in TOKENIZER_DIR."""
    write_table(ByteBpe.from_ranks().encode(documents), output)


COMMANDS = {
    "archive": _archive,
    "extract-text": _extract_text,
    "identify-language": _identify_language,
    "score": _score,
    "drop-near-copies": _deduplicate_documents,
    "cut-repeated-bytes": _remove_repeated_bytes,
    "cut-repeated-words": _remove_repeated_words,
    "decontaminate": _decontaminate,
    "fingerprint": _fingerprint,
    "tokenize": _tokenize,
}
# Command parameters that are not input tables, mapped to their CLI argument name and help text.
_FOLDERS = {
    "output": ("output", "folder to write to"),
    "model": (
        "--model",
        "folder of a saved model to use; if it has none, the fitted one is saved there",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Apply one operator, with its default settings, to Parquet tables."""
    parser = argparse.ArgumentParser(
        "python -m rotorlens.llm",
        description="Prepare text for language-model training.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters:
            argument_name, help_text = _FOLDERS.get(
                parameter, (parameter, "Parquet table")
            )
            subparser.add_argument(argument_name, help=help_text)
    arguments = vars(parser.parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    dir_kwargs = {name: arguments.pop(name) for name in _FOLDERS if name in arguments}
    spark = build_session()
    limit_arrow_batch_size(spark)
    try:
        input_paths = [
            require_path(spark, path, f"the {name} table")
            for name, path in arguments.items()
        ]
        function(*map(spark.read.parquet, input_paths), **dir_kwargs)
    except RotorlensError as error:
        print(f"rotorlens: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
