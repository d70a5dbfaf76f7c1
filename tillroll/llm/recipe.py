"""Models and settings used to prepare the corpus in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.language import LanguageModel, train_language_model
from tillroll.llm.quality_classifier import SubwordClassifier, train_quality_classifier
from tillroll.llm.quality_rules import NgramRegression, train_quality_regression
from tillroll.llm.tables import read_table
from tillroll.llm.training import is_held_out
from tillroll.llm.url_filter import Rule

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

ENCODING_TOKENIZER = "byte_bpe_50k.json"

FILE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def quality_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the subword classifier on the labelled documents in the training split."""
    labels = read_table(spark, data_dir, "labels")
    return train_quality_classifier(_read_training_documents(spark, data_dir), labels)


def build_quality_regression(spark: SparkSession, data_dir: str) -> NgramRegression:
    """Train the calibrated regression on the labelled documents in the training split."""
    labels = read_table(spark, data_dir, "labels")
    return train_quality_regression(_read_training_documents(spark, data_dir), labels)


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the n-gram language identification model on the training split."""
    return train_language_model(_read_training_documents(spark, data_dir))


def _read_training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").where(~is_held_out())
