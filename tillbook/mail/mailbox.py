"""Load the mailbox tables and derive each message's branch and processed flag from its labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    upper,
    zeroifnull,
)

from tillbook.mail.attachments import INGESTED_EXTENSIONS
from tillbook.mail.headers import BANK_SENDERS, BankSenders
from tillbook.sources.inputs import INPUT_SCHEMAS, read_input
from tillbook.storage.scratch import materialize

PROCESSED_LABEL = "PROCESADO"


@dataclass(frozen=True)
class Mailbox:
    """The tables of a mailbox export and the ordered list of ``branches`` to process in a run."""

    messages: DataFrame
    attachments: DataFrame
    labels: DataFrame
    branches: DataFrame
    bank_senders: BankSenders = field(default_factory=lambda: BANK_SENDERS)
    landed_endings: tuple[str, ...] = INGESTED_EXTENSIONS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Mailbox":
        table_names = ("mail_messages", "mail_attachments", "mail_labels", "branches")
        return cls(*(read_input(spark, data_dir, name) for name in table_names))

    def for_branches(self, names: Sequence[str]) -> "Mailbox":
        """Return a copy of this mailbox with a different list of branches."""
        branch_table = pa.table(
            {"list_pos": range(len(names)), "etiqueta": list(names)}
        )
        spark = self.messages.sparkSession
        return replace(
            self,
            branches=spark.createDataFrame(branch_table, INPUT_SCHEMAS["branches"]),
        )

    def labelled(
        self, materializer: Callable[[DataFrame], DataFrame] = materialize
    ) -> DataFrame:
        """Return the messages with ``etiqueta`` (their first listed branch), ``done`` and ``pending``.

        Labels are resolved once per distinct ``label_ids`` array. The lookup table is materialized so
        that Spark knows its size and, while it is small, can broadcast it instead of shuffling messages.
        """
        message_labels = self.messages.select(
            "label_ids", explode("label_ids").alias("label_id")
        )
        roles = message_labels.join(self.label_roles(), "label_id")
        label_lookup = roles.groupBy("label_ids").agg(
            min_by("etiqueta", "list_pos").alias("etiqueta"),
            bool_or("done").alias("done"),
        )
        labelled = self.messages.join(materializer(label_lookup), "label_ids", "left")
        is_done = coalesce("done", lit(False))
        return labelled.withColumns(
            {"done": is_done, "pending": isnotnull("etiqueta") & ~is_done}
        )

    def pending(
        self, materializer: Callable[[DataFrame], DataFrame] = materialize
    ) -> DataFrame:
        """Return the messages that belong to a listed branch and do not have the processed label."""
        return self.labelled(materializer).filter("pending")

    def surely_done(self) -> Column:
        """Check for the first processed label, which covers nearly all ``done`` messages without a join."""
        first_label = (
            self.labels.filter(upper("name") == PROCESSED_LABEL)
            .select("id")
            .orderBy("id")
            .limit(1)
        )
        return array_contains("label_ids", first_label.scalar()).eqNullSafe(True)

    def label_roles(self) -> DataFrame:
        """Return the branch and processed labels as ``label_id, list_pos, etiqueta, done``."""
        labels = self.labels.selectExpr("id AS label_id", "upper(name) AS name")
        branches = self.branches.selectExpr("*", "upper(etiqueta) AS name")
        roles = labels.join(branches, "name", "left").withColumn(
            "done", col("name") == PROCESSED_LABEL
        )
        return roles.filter("done OR etiqueta IS NOT NULL")


def messages_by_label(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one summary row per message and known label."""
    message_labels = messages.select(
        col("id").alias("msg_id"),
        explode("label_ids").alias("label_id"),
        "received_at",
        col("payload.mimeType").alias("mime_type"),
        zeroifnull(array_size("payload.headers")).alias("n_headers"),
        zeroifnull(array_size("payload.parts")).alias("n_children"),
    )
    label_names = labels.selectExpr("id AS label_id", "upper(name) AS label")
    joined = message_labels.distinct().join(label_names, "label_id")
    return joined.select("msg_id", "label_id", "label", *message_labels.columns[2:])
