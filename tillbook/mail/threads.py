"""Group replies and corrected resends into threads with their original message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, bool_or, col, inline, lit

from tillbook.functions.text import empty_to_null, strip
from tillbook.mail.headers import get_header
from tillbook.operators.components import connected_components
from tillbook.operators.rows import make_struct
from tillbook.storage.scratch import materialize


def assign_threads(messages: DataFrame) -> DataFrame:
    """Return ``msg_id, thread_id, thread_size``, where the thread ID is its smallest message ID."""
    header_refs = [
        make_struct(link=empty_to_null(strip(get_header(name))), is_reply=lit(is_reply))
        for name, is_reply in [("Message-ID", False), ("In-Reply-To", True)]
    ]
    links = messages.select(
        col("id").alias("node"), inline(array(*header_refs))
    ).distinct()
    # A shared Message-ID alone does not connect messages, and neither do replies to a missing message.
    has_original_and_reply = bool_or("is_reply") & ~bool_and("is_reply")
    return connected_components(materialize(links), has_original_and_reply).toDF(
        "msg_id", "thread_id", "thread_size"
    )
