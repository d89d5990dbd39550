"""Job and task state sets.

"Queued" has several definitions across the reports, so each report names the set
it uses. Status text always matches exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job states in lifecycle order; the position breaks ties between rows of one job
# that share a timestamp.
JOB_LIFECYCLE = (
    "pending", "defined", "waiting", "throttled", "assigned", "activated", "sent",
    "starting", "running", "holding", "merging", "transferring", "finished",
    "failed", "closed", "cancelled",
)

# Queued-state sets used by the different reports.
WAIT4 = ("defined", "assigned", "activated", "starting")
WAIT4S = WAIT4 + ("sent",)
WAIT5 = ("pending", "defined", "activated", "sent", "starting")
WAIT6 = WAIT5 + ("assigned",)
WAIT7 = WAIT6 + ("throttled",)

FINALIZING = ("holding", "merging", "transferring")
EXECUTING = ("running",) + FINALIZING
JOB_END = ("finished", "failed", "closed", "cancelled")
NOT_COMPLETED = ("failed", "closed", "cancelled")

# Task states.
TASK_END = ("finished", "failed", "done", "broken", "aborted")
TASK_LIVE = ("defined", "ready", "running", "pending", "scouting", "throttled",
             "exhausted", "rerefine")
TASK_BAD = ("failed", "aborted", "broken", "aborting", "tobroken", "toretry")

# Job-store precedence, most advanced first.
STORE_RANK = ("recent", "archive", "active", "waiting", "defined")

# Phases of the hourly workload reports: a job state maps to one phase; the end
# states are phases of their own. The job state "waiting" belongs to the waiting phase.
PHASE_WAITING = WAIT7 + ("waiting",)


def lifecycle_rank(status: Column) -> Column:
    """1-based position of a job state in the lifecycle, 0 for unknown text."""
    return F.array_position(F.array(*[F.lit(s) for s in JOB_LIFECYCLE]), status)


def store_rank(store: Column) -> Column:
    """1 for the most advanced store; unknown store names rank last."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STORE_RANK]), store)
    return F.when(pos == 0, F.lit(len(STORE_RANK) + 1)).otherwise(pos)


def job_phase(status: Column) -> Column:
    """waiting / running / finalizing, or the state itself for end states."""
    return (
        F.when(status.isin(*PHASE_WAITING), F.lit("waiting"))
        .when(status == "running", F.lit("running"))
        .when(status.isin(*FINALIZING), F.lit("finalizing"))
        .otherwise(status)
    )
