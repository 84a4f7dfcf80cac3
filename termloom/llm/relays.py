"""Multi-stage shuffle routing for exchanging runs among a large number of tasks.

If each task split its batch into one run per destination task, runs would shrink to single rows on a large corpus.
Instead, a batch is split into one run per *group* of adjacent tasks, and each run is sent to a relay task in its group.
The relay merges the runs it receives and splits them among smaller groups, until each group is a single task.
"""

from itertools import count

# Maximum number of runs a task splits a batch into.
FAN_OUT = 256


def group_sizes(n_tasks: int, fan_out: int) -> list[int]:
    """Return the group size for each stage, ending with 1, using the fewest stages and the most even fan-out."""
    if fan_out < 2:
        raise ValueError("A task must send to at least two others")
    n_stages = next(stages for stages in count(1) if fan_out**stages >= n_tasks)
    base = next(base for base in count(1) if base**n_stages >= n_tasks)
    return [base**stages_left for stages_left in reversed(range(n_stages))]


def select_relay_task(
    group_id: int, group_size: int, n_tasks: int, sender_id: int
) -> int:
    """Return the task in the group that receives the sender's run. The last group may be smaller than the others."""
    first_task = group_id * group_size
    return first_task + sender_id % min(group_size, n_tasks - first_task)
