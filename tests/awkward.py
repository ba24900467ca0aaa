"""Synthetic test tables covering the edge cases that the schemas allow.

Timestamps are not monotonic in offset order and fall on or next to every boundary the jobs use.
Offsets cross bitmap word, block and 32-bit boundaries. Names are empty, numeric, non-ASCII or
differ only in case, payloads are deliberately corrupted, and rows are duplicated across files.
"""

import random
from datetime import timedelta

from tests.support import START_TIME, add_file

BILLING_TOPICS = ["meter.readings", "gateway.access", "device.state"]
TOPICS = [
    *BILLING_TOPICS,
    "device.commands",
    "device.replies",
    "Meter.Readings",
    "001",
    "",
    "é/=%",
]
SCOPES = [
    ("mykafka", "/consumers/offsets", "billing"),
    ("mykafka", "/consumers/offsets", "Billing"),
    ("mykafka", "/consumers/offsets", "007"),
    ("mykafka", "/consumers/offsets", ""),
    ("mykafka", "/consumers/offsets", " a:b/* "),
    ("mykafka", "/replay/offsets", "billing"),
    ("staging", "/consumers/offsets", "billing"),
]
KEYS = [None, b"", b"k", b"K", b"hot", b"hot", b"hot", b"\xff", b"\xfe", "键".encode()]
VALUES = [
    None,
    b"",
    b"null",
    b"plain",
    b"a,b)",
    b"two\nlines",
    b"ends)\n(001,early",
    b"\r\n\n",
    b"\x00",
    b"\xff\xff",
    b"\xe4\xbd",
    b"\xed\xa0\x80\n",
    "�😀".encode(),
    b'{"device":"d","wh":5}',
]
RECORD_START_LINES = ["(001,a)", "(001,open", "(,x)", "(001,", "(é/=%,😀)"]
LINES = [*RECORD_START_LINES, "(001)", "(nope,x)", "mid", "end)", ")", ""]
VALID_INT_STRINGS = ["0", "1", "01", "+1", "-1", "-0", "2147483647", "0" * 25 + "2"]
INVALID_INT_STRINGS = [
    "",
    " 1",
    "1\n",
    "1.0",
    "x",
    "+",
    "٣",
    "2147483648",
    "9223372036854775808",
]


class _EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.offsets = {
            (topic, partition): self._offsets()
            for topic in TOPICS
            for partition in (0, 1, 2, -1, 2**33)[: 5 if topic in BILLING_TOPICS else 2]
        }

    def _offsets(self):
        offset = self.random.choice([0, 0, 60, 2**16 - 9, 2**32 - 5])
        offsets = []
        for _ in range(self.random.choice([1, 30, 90, 450])):
            offsets.append(offset)
            offset += self.random.choices(
                [1, 2, 64, 70_000, 2**34], [200, 10, 3, 2, 1]
            )[0]
        return offsets

    def some(self, values):
        return self.random.choice(list(values))

    def time(self, days=15):
        step_minutes = self.some([10, 30, 30, 360, 720])
        aligned_delta = timedelta(
            minutes=step_minutes
            * self.random.randrange(-1, days * 1440 // step_minutes)
        )
        return (
            START_TIME
            + aligned_delta
            + timedelta(microseconds=self.some([0, 0, 0, 1, -1]))
        )

    def near(self, partition):
        if self.random.random() < 0.1:
            return self.some([-1, 0, 2**45])
        return self.some(self.offsets.get(partition, [7])) + self.some([0, 0, 1, -1])

    def partition(self):
        return self.some([*self.offsets, ("gone", 0), ("meter.readings", 99)])

    def log_records(self):
        for (topic, partition), offsets in self.offsets.items():
            days = (
                1
                if topic in ("device.commands", "device.replies")
                else self.some([3, 15])
            )
            for offset in offsets:
                appended_at = self.time(days)
                late_event_time = appended_at - timedelta(
                    minutes=10, microseconds=self.some([0, 1])
                )
                before_1970 = START_TIME.replace(year=1969) + timedelta(seconds=1)
                created_at = self.some(
                    [None, appended_at, late_event_time, START_TIME, before_1970]
                )
                yield topic, partition, offset, self.some(KEYS), self.some(
                    VALUES
                ), created_at, appended_at

    def partition_bounds(self):
        yield "empty", 0, 5, 5
        yield "meter.readings", 7, 0, 0
        for partition, offsets in self.offsets.items():
            low = offsets[self.some([0, 0, len(offsets) // 4])]
            high = offsets[self.some([-1, -1, len(offsets) * 3 // 4])] + self.some(
                [0, 1, 3]
            )
            if partition[1] == 0 or self.random.random() < 0.85:
                yield *partition, *(
                    (high, low) if self.random.random() < 0.15 else (low, high)
                )

    def offset_polls(self):
        for *partition, polled_at in {
            (*self.partition(), self.time()): None for _ in range(200)
        }:
            yield *partition, polled_at, None, self.some(
                [None, *[self.near(tuple(partition))] * 5]
            )

    def topic_settings(self):
        yield from [("meter.readings", "delete", 240), ("device.state", "compact", 24)]
        yield from [
            ("gateway.access", "delete", 0),
            ("001", "delete", None),
            ("", "compact", None),
        ]
        yield from [("é/=%", "Compact", 1), ("device.replies", "delete", 2**20)]

    def consumer_jobs(self):
        for job_id in range(24):
            scope = self.some(
                [*SCOPES, ("team", "/r", None), ("team", "/r", f"own-{job_id}")]
            )
            candidate_topics = [*TOPICS, "", " 001", "gone", "empty"]
            topics = self.random.choices(candidate_topics, k=self.some(range(4)))
            topic_list = self.some([None, *[",".join(topics)] * 8])
            reset_policy = self.some(
                [None, "", "smallest", "LARGEST", " largest", "earliest"]
            )
            addresses = [self.some([None, "", " ", "host.invalid"]) for _ in range(2)]
            yield job_id, *scope, topic_list, reset_policy, *addresses

    def offset_commits(self):
        entries = [(*self.some(SCOPES), *self.partition()) for _ in range(70)]
        entries += [
            (*SCOPES[0], *p) for p in self.offsets if self.random.random() < 0.5
        ]
        last_offsets, commit_seq = {}, 0
        for _ in range(700):
            entry = self.some(entries)
            if entry not in last_offsets or self.random.random() < 0.4:
                last_offsets[entry] = self.near(entry[3:])
            commit_seq += self.some([1, 1, 2**17, 2**38])
            yield commit_seq, *entry, last_offsets[entry], self.time()

    def batch_ranges(self, jobs, commits):
        ranges = {}
        for job_id in range(26):
            assigned_partitions = [self.partition() for _ in range(2)] + [("001", 0)]
            for _ in range(self.some([1, 12])):
                timestamp = self.time()
                run_no = self.some([1, 2, 3])
                for partition in assigned_partitions[: self.some([2, 3])]:
                    bounds = [self.near(partition), self.near(partition)]
                    bounds = self.some(
                        [sorted(bounds), sorted(bounds), bounds, bounds[:1] * 2]
                    )
                    ranges[job_id, timestamp, *partition] = (run_no, *bounds)
        job_id_by_scope = {job[1:4]: job[0] for job in jobs}
        for _, *scope, topic, partition, offset, timestamp in self.random.sample(
            commits, 150
        ):
            jitter = timedelta(
                minutes=self.some([-15, 0, 15]), microseconds=self.some([-1, 0, 1])
            )
            job_id = job_id_by_scope.get(tuple(scope), 0)
            ranges[job_id, timestamp + jitter, topic, partition] = (
                1,
                offset - 3,
                offset,
            )
        for (job_id, timestamp, *partition), (run_no, *bounds) in ranges.items():
            yield job_id, run_no, timestamp, *partition, *bounds, self.some(
                [None, *range(3, 12)]
            )

    def printed_lines(self):
        for file_no in range(8):
            line_no = self.some([1, 2**16 - 20])
            for _ in range(80):
                line_no += self.some([1, 1, 1, 1, 2, 2**16])
                yield self.some(
                    [file_no, file_no, 0]
                ), f"file-{file_no}", line_no, self.some(LINES)

    def store_nodes(self):
        root, nodes = "/mykafka/consumers/offsets", {}
        for group in ("billing", "Billing", "007", "sound", " spaced"):
            include_invalid = group in ("billing", "007")
            for _ in range(30):
                int_strings = (
                    VALID_INT_STRINGS + INVALID_INT_STRINGS[1:] * include_invalid
                )
                data = self.some(
                    [s.encode() for s in int_strings]
                    + [None, b"", b"\xff"] * include_invalid
                )
                nodes[
                    f"{root}/{group}/{self.some(TOPICS[:3])}/{self.some(int_strings)}"
                ] = data
        for path in ("", "/g", "/g/t", "/g/t/", "/g//0", "/g/t/0/owner", "2/g/t/0"):
            nodes[root + path] = b"x"
        return [
            (path, data, self.some([START_TIME, self.time()]))
            for path, data in nodes.items()
        ]

    def seek_requests(self):
        for request_id in range(60):
            partition = self.partition()
            target_offset = self.some([None, *[self.near(partition)] * 6])
            yield request_id, *self.some(
                SCOPES[:1] * 5 + SCOPES
            ), *partition, target_offset, self.time()


def write_edge_case_tables(output_dir, seed):
    """Write all input tables, each split across three files."""
    generator = _EdgeCaseTableGenerator(seed)
    unique_tables = [
        "partition_bounds",
        "topic_settings",
        "consumer_jobs",
        "store_nodes",
        "seek_requests",
    ]
    tables_with_duplicates = [
        "log_records",
        "offset_polls",
        "offset_commits",
        "printed_lines",
    ]
    tables = {
        name: list(getattr(generator, name)())
        for name in unique_tables + tables_with_duplicates
    }
    jobs = tables["consumer_jobs"]
    commits = tables["offset_commits"]
    tables["batch_ranges"] = list(generator.batch_ranges(jobs, commits))
    for name, rows in tables.items():
        if name not in unique_tables:
            rows = rows + generator.random.choices(rows, k=len(rows) // 5)
        generator.random.shuffle(rows)
        for part in range(3):
            add_file(output_dir, name, rows[part::3])
