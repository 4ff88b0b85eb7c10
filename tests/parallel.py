"""Run large test selections in parallel processes, since small Spark jobs leave most cores idle.

Each worker runs whole modules and sends its reports to the main process. Set ``TEST_PROCESSES=1`` to run serially.
"""

import json
import os
import subprocess
import sys
from itertools import groupby
from queue import SimpleQueue
from threading import Thread

import pytest

_MIN_TESTS = 200
_REPORT_PIPE_ENV_VAR = "TEST_REPORT_PIPE"


def _start_worker(
    config: pytest.Config, node_ids: list[str], report_queue: SimpleQueue
) -> subprocess.Popen:
    """Start a worker process and forward its reports to the queue, followed by a None sentinel."""
    read_fd, write_fd = os.pipe()
    process = subprocess.Popen(
        [
            sys.executable,
            "-m",
            "pytest",
            "-p",
            "no:cacheprovider",
            f"--tb={config.option.tbstyle}",
            *node_ids,
        ],
        cwd=config.rootpath,
        env=os.environ | {_REPORT_PIPE_ENV_VAR: str(write_fd)},
        pass_fds=[write_fd],
        stdout=subprocess.DEVNULL,
    )
    os.close(write_fd)

    def forward_reports() -> None:
        with open(read_fd) as pipe:
            for line in pipe:
                report_queue.put(line)
        report_queue.put(None)

    Thread(target=forward_reports, daemon=True).start()
    return process


class ProcessPool:
    """Pytest plugin that distributes tests to worker processes and relays their reports to the main process."""

    def __init__(self, config: pytest.Config):
        self._config = config
        self._pipe = (
            open(int(os.environ[_REPORT_PIPE_ENV_VAR]), "w")
            if _REPORT_PIPE_ENV_VAR in os.environ
            else None
        )

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        if self._pipe:
            data = self._config.hook.pytest_report_to_serializable(
                config=self._config, report=report
            )
            print(json.dumps(data), file=self._pipe, flush=True)

    def pytest_runtestloop(self, session: pytest.Session) -> bool | None:
        config = self._config
        num_workers = int(os.environ.get("TEST_PROCESSES", min(4, os.cpu_count() // 2)))
        should_parallelize = num_workers > 1 and len(session.items) >= _MIN_TESTS
        if (
            self._pipe
            or not should_parallelize
            or config.option.collectonly
            or session.testsfailed
        ):
            return None
        modules = [
            [item.nodeid for item in items]
            for _, items in groupby(session.items, lambda item: item.path)
        ]
        report_queue = SimpleQueue()
        pending_ids = {item.nodeid for item in session.items}
        workers = [
            _start_worker(config, sum(modules[n::num_workers], []), report_queue)
            for n in range(min(num_workers, len(modules)))
        ]
        try:
            for line in (
                line for _ in workers for line in iter(report_queue.get, None)
            ):
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=json.loads(line)
                )
                config.hook.pytest_runtest_logreport(report=report)
                if report.when == "teardown":
                    pending_ids.discard(report.nodeid)
                if session.shouldfail:
                    raise session.Failed(session.shouldfail)
            if pending_ids:
                raise session.Failed(
                    f"{len(pending_ids)} tests never finished, among them {min(pending_ids)}"
                )
        finally:
            for worker in workers:
                worker.terminate()
        return True
