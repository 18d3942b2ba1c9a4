"""Registry of streaming jobs for the message topic.

Each job takes the topic records, a word matcher, a warehouse and an optional `interval`.
The jobs use separate checkpoints and can run concurrently, but only one of the first four
may write to a given warehouse's message history.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from rosterlake.streaming.cooldown import start_cooldown, start_cooldown_cycle
from rosterlake.streaming.exchanges import start_conversations, start_escalations
from rosterlake.streaming.flagging import (
    start_dead_letters,
    start_deduplication,
    start_flagging,
)
from rosterlake.streaming.monitors import start_flag_counters, start_hourly_rates
from rosterlake.streaming.strikes import start_strike_cycle

StreamStarter = Callable[..., StreamingQuery]


def _ignore_words_arg(start_stream: StreamStarter) -> StreamStarter:
    return lambda records_df, matcher, warehouse, **kwargs: start_stream(
        records_df, warehouse, **kwargs
    )


STREAMS: dict[str, StreamStarter] = {
    "flagging": start_flagging,
    "flagging_by_broker_clock": partial(start_flagging, broker_clock=True),
    "strike_cycle": partial(start_strike_cycle, clock=partial(datetime.now, UTC)),
    "cooldown_cycle": partial(start_cooldown_cycle, clock=partial(datetime.now, UTC)),
    "cooldown": start_cooldown,
    "flag_counters": start_flag_counters,
    "hourly_rates": start_hourly_rates,
    "escalations": start_escalations,
    "conversations": start_conversations,
    "dead_letters": _ignore_words_arg(start_dead_letters),
    "distinct_messages": _ignore_words_arg(start_deduplication),
}
