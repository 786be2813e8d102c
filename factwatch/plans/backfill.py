"""Long backfills that can be stopped and resumed."""

from dataclasses import replace
from datetime import date

from factwatch.functions.periods import ONE_DAY, Period, parse_date
from factwatch.plans.monitor import Run, record_run
from factwatch.sources.facts import FactTable
from factwatch.sources.stored import StoredTable

# One calendar quarter. Each chunk rereads its lookback window, so small chunks add overhead.
CHUNK_DAYS = 92


def resumable_backfill(
    facts: FactTable,
    run: Run,
    log: StoredTable,
    quarantine_path: str,
    chunk_days: int = CHUNK_DAYS,
    stop_after: date | str | None = None,
) -> list[Period]:
    """Reprocess the rest of the run's period in chunks and return the chunks processed.

    Each chunk's rows and checkpoint are committed atomically. Calling this again with the same
    table and period therefore resumes after the last completed day, whether the previous
    attempt failed or paused at `stop_after`.
    """
    checkpoint_key = f"backfill of {facts.name} for {run.period} finished through"
    last_completed = log.progress.get(checkpoint_key)
    start = parse_date(last_completed) + ONE_DAY if last_completed else run.period.start
    end = min(run.period.end, parse_date(stop_after or run.period.end))
    chunks = list(Period(start, end).chunks(chunk_days)) if start <= end else []
    for chunk in chunks:
        chunk_run = replace(run, period=chunk, reprocess=True)
        record_run(
            facts, chunk_run, log, quarantine_path, {checkpoint_key: str(chunk.end)}
        )
    return chunks
