"""Command-line interface. See `python -m tallyfleet COMMAND --help`."""

import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyfleet.cli.arguments import build_parser
from tallyfleet.cli.context import Context
from tallyfleet.plans.checks import JobError, NotConfirmedError
from tallyfleet.session import build_session
from tallyfleet.sources.warehouse import ConcurrentWriteError

log = logging.getLogger("tallyfleet")

EXIT_REFUSED = 1
EXIT_INTERRUPTED = 130
CANCEL_WAIT_SECONDS = 10


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with _interrupt_on_signals(spark) as stop_requested:
            options.run(Context(spark, options, stop_requested))
    except NotConfirmedError as exc:
        log.error("%s Add --yes to go ahead.", exc)
        return EXIT_REFUSED
    except (JobError, ConcurrentWriteError) as exc:
        log.error("%s", exc)
        return EXIT_REFUSED
    except KeyboardInterrupt:
        log.warning(
            "Stopped. What was committed stays; run the command again for the rest."
        )
        return EXIT_INTERRUPTED
    return EXIT_INTERRUPTED if stop_requested.is_set() else 0


@contextmanager
def _interrupt_on_signals(spark: SparkSession) -> Iterator[threading.Event]:
    """Cancel Spark jobs and raise `KeyboardInterrupt` on SIGINT or SIGTERM for a clean shutdown."""
    stop_requested = threading.Event()

    def handle_signal(signum: int, frame) -> None:
        stop_requested.set()
        # This thread is probably blocked in a JVM call and cannot make another.
        cancel_thread = threading.Thread(target=spark.sparkContext.cancelAllJobs)
        cancel_thread.start()
        cancel_thread.join(CANCEL_WAIT_SECONDS)
        raise KeyboardInterrupt

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
