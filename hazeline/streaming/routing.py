"""Record the routing outcome of every message on a topic in a ledger table."""

from pyspark.sql import DataFrame

from hazeline.operators.messages import Envelope, route_messages
from hazeline.schemas import LONG, TEXT, build_schema
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import Topic
from hazeline.streaming.runner import consume_in_order

LEDGER_TABLE = "routed_messages"
_LEDGER_SCHEMA = build_schema(
    message_no=LONG, message_type=TEXT, outcome=TEXT, n_records=LONG
)


def route_topic(
    topic: Topic, envelope: Envelope, store: TableStore, *, follow: bool = False
) -> DataFrame:
    """Record each message's type and outcome, including messages after the end marker, and return the full ledger."""

    def process(messages: DataFrame, end_message_no: int | None) -> Changes:
        return Changes(
            append={LEDGER_TABLE: route_messages(messages, envelope, end_message_no)}
        )

    consume_in_order(topic, envelope, store, process, follow=follow)
    return store.read(LEDGER_TABLE, if_absent=_LEDGER_SCHEMA)
