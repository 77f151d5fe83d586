"""Input tables and fitted models shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexivote.operators.dictionary import build_dictionary
from lexivote.operators.profiles import LabelledPages
from lexivote.operators.tfidf import TfidfModel
from lexivote.operators.voting import Classifier
from lexivote.sources.dump import Dump
from lexivote.sources.links import filter_valid_links
from lexivote.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Accessors for the tables in a data directory. The ``fit_*`` methods refit on every call."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return read_table(self.spark, self.data_dir, name)

    def dump(self) -> Dump:
        """Return the raw page lines as a ``Dump``."""
        return Dump(self.table("page_lines"))

    def pages(self) -> DataFrame:
        """Return ``(doc_id, body)`` for each page line."""
        return self.dump().pages()

    def links(self) -> DataFrame:
        """Return the valid ``(doc_id, category)`` links, including duplicates."""
        return filter_valid_links(self.table("category_links"))

    def texts(self) -> DataFrame:
        """Return the static batch of ``(query_id, query_text)`` rows."""
        return self.table("query_texts")

    def fit_dictionary(self) -> DataFrame:
        """Build only the dictionary, which avoids a shuffle by page."""
        return build_dictionary(self.pages())

    def fit_model(self) -> TfidfModel:
        """Fit the TF-IDF model: dictionary, IDF and page vectors."""
        return TfidfModel.fit_dump(self.dump())

    def fit_labelled(self) -> LabelledPages:
        """Fit the TF-IDF model and return the page vectors with their category links."""
        model = self.fit_model()
        return LabelledPages.of(model.vectors(), self.links(), model.counts)

    def fit_classifier(self) -> Classifier:
        """Train the default kNN classifier, which uses the ten nearest links by dot product."""
        return Classifier.train(self.fit_model(), self.links())
