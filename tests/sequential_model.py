"""A plain sequential model of the inventory: requests applied one at a time.

It is the brute-force statement of what the write jobs compute, used only
by the tests.  Snapshot rows that repeat a key keep the smallest row, as the
jobs do.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

OK, BAD, AE, NE, ERR = "OK", "BAD_PARAMS", "ALREADY_EXISTS", "NOT_EXISTS", "ERROR"


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _sort_key(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


def _by_key(rows: list[dict], key: str, attrs: list[str]) -> dict:
    out: dict = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        v = tuple(r[a] for a in attrs)
        if k not in out or _sort_key(v) < _sort_key(out[k]):
            out[k] = v
    return out


def _pairs(rows: list[dict], a: str, b: str) -> set:
    return {(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None}


class Model:
    def __init__(self, folder: str):
        self.folder = folder
        self.only: dict | None = None
        self.files = _by_key(_rows(folder, "stored_files"), "file_id", ["file_type", "size"])
        self.disks = _by_key(_rows(folder, "disks"), "disk_id", ["company", "speed", "free_space", "cost"])
        self.rams = _by_key(_rows(folder, "ram_modules"), "ram_id", ["company", "size"])
        self.disks_of: dict = defaultdict(set)  # kept by file, so that a request looks at its own file only
        for f, d in _pairs(_rows(folder, "file_placements"), "file_id", "disk_id"):
            self.disks_of[f].add(d)
        self.attachments = _pairs(_rows(folder, "ram_attachments"), "ram_id", "disk_id")
        self.ledger: dict = defaultdict(lambda: defaultdict(int))
        for d, v in self.disks.items():
            self.ledger[d].update(opening_free=v[2], lowest_free=v[2])

    @property
    def placements(self) -> set:
        return {(f, d) for f, ds in self.disks_of.items() for d in ds}

    def requests(self, log: str, action: str | None = None) -> list[dict]:
        if self.only is not None:
            return [self.only]
        seen: dict = {}
        for r in _rows(self.folder, log):
            if action is None or r.get("action") == action:
                seen.setdefault(r["seq"], r)
        return [seen[s] for s in sorted(seen)]

    # Files

    def file_log(self, action: str | None = None) -> dict:
        out = {}
        for r in self.requests("file_requests", action):
            fid = r["file_id"]
            if r["action"] == "insert":
                if fid is None or r["file_type"] is None or r["size"] is None or fid <= 0 or r["size"] < 0:
                    out[r["seq"]] = (BAD, 0)
                elif fid in self.files:
                    out[r["seq"]] = (AE, 0)
                else:
                    self.files[fid] = (r["file_type"], r["size"])
                    out[r["seq"]] = (OK, 0)
            else:
                refunded = 0
                if fid is not None and fid in self.files:
                    size = self.files[fid][1]
                    holding = self.disks_of.pop(fid, set())
                    for d in holding:
                        c, s, free, cost = self.disks[d]
                        self.disks[d] = (c, s, free + size, cost)
                    refunded = size * len(holding)
                    del self.files[fid]
                out[r["seq"]] = (OK, refunded)
        return out

    # Disks and RAM modules

    def disk_log(self, action: str | None = None) -> dict:
        out = {}
        for r in self.requests("disk_requests", action):
            did = r["disk_id"]
            if r["action"] == "insert":
                vals = [r["company"], r["speed"], r["free_space"], r["cost"]]
                if did is None or any(v is None for v in vals) or did <= 0 or r["speed"] <= 0 \
                        or r["cost"] <= 0 or r["free_space"] < 0:
                    out[r["seq"]] = BAD
                elif did in self.disks:
                    out[r["seq"]] = AE
                else:
                    self.disks[did] = tuple(vals)
                    out[r["seq"]] = OK
            elif did is not None and did in self.disks:
                del self.disks[did]
                for held in self.disks_of.values():
                    held.discard(did)
                self.attachments = {(m, d) for m, d in self.attachments if d != did}
                out[r["seq"]] = OK
            else:
                out[r["seq"]] = NE
        return out

    def ram_log(self, action: str | None = None) -> dict:
        out = {}
        for r in self.requests("ram_requests", action):
            rid = r["ram_id"]
            if r["action"] == "insert":
                if rid is None or r["company"] is None or r["size"] is None or rid <= 0 or r["size"] <= 0:
                    out[r["seq"]] = BAD
                elif rid in self.rams:
                    out[r["seq"]] = AE
                else:
                    self.rams[rid] = (r["company"], r["size"])
                    out[r["seq"]] = OK
            elif rid is not None and rid in self.rams:
                del self.rams[rid]
                self.attachments = {(m, d) for m, d in self.attachments if m != rid}
                out[r["seq"]] = OK
            else:
                out[r["seq"]] = NE
        return out

    # Links

    def link_log(self, action: str | None = None) -> dict:
        out = {}
        for r in self.requests("link_requests", action):
            pair = (r["ram_id"], r["disk_id"])
            if r["action"] == "attach":
                if None in pair:
                    out[r["seq"]] = ERR
                elif pair[0] not in self.rams or pair[1] not in self.disks:
                    out[r["seq"]] = NE
                elif pair in self.attachments:
                    out[r["seq"]] = AE
                else:
                    self.attachments.add(pair)
                    out[r["seq"]] = OK
            elif pair in self.attachments:
                self.attachments.discard(pair)
                out[r["seq"]] = OK
            else:
                out[r["seq"]] = NE
        return out

    def pair_log(self) -> dict:
        out = {}
        for r in self.requests("pair_requests"):
            fid, did = r["file_id"], r["disk_id"]
            fvals = [r["file_type"], r["size"]]
            dvals = [r["company"], r["speed"], r["free_space"], r["cost"]]
            if fid is None or any(v is None for v in fvals) or fid <= 0 or r["size"] < 0:
                out[r["seq"]] = ERR
            elif fid in self.files:
                out[r["seq"]] = AE
            elif did is None or any(v is None for v in dvals) or did <= 0 or r["speed"] <= 0 \
                    or r["cost"] <= 0 or r["free_space"] < 0:
                out[r["seq"]] = ERR
            elif did in self.disks:
                out[r["seq"]] = AE
            else:
                self.files[fid] = tuple(fvals)
                self.disks[did] = tuple(dvals)
                out[r["seq"]] = OK
        return out

    def place_log(self, action: str | None = None) -> dict:
        """seq -> (status, refunded, links_removed)."""
        out = {}
        for r in self.requests("place_requests", action):
            fid, did = r["file_id"], r["disk_id"]
            if r["action"] == "add":
                if fid is None or did is None:
                    out[r["seq"]] = (BAD, 0, 0)
                elif fid not in self.files or did not in self.disks:
                    out[r["seq"]] = (NE, 0, 0)
                elif self.files[fid][1] > self.disks[did][2]:
                    out[r["seq"]] = (BAD, 0, 0)
                    self.ledger[did]["refused_adds"] += 1
                elif did in self.disks_of[fid]:
                    out[r["seq"]] = (AE, 0, 0)
                else:
                    self.disks_of[fid].add(did)
                    self._move(did, -self.files[fid][1], "taken")
                    out[r["seq"]] = (OK, 0, 0)
            else:
                held = self.disks_of.pop(fid, set()) if fid is not None else set()
                for d in held:
                    if d == did:
                        self._move(d, self.files[fid][1], "refunded")
                    else:
                        self.ledger[d]["lost"] += self.files[fid][1]
                out[r["seq"]] = (OK, self.files[fid][1] if did in held else 0, len(held))
        return out

    def _move(self, did: int, change: int, entry: str) -> None:
        c, s, free, cost = self.disks[did]
        self.disks[did] = (c, s, free + change, cost)
        self.ledger[did][entry] += abs(change)
        self.ledger[did]["lowest_free"] = min(self.ledger[did]["lowest_free"], free + change)

    def all_logs(self, watch=None) -> set:
        """(log, seq, status) of all logs, merged into one arrival order; ``watch(log, request)`` follows each."""
        steps = {"file_requests": self.file_log, "disk_requests": self.disk_log, "ram_requests": self.ram_log,
                 "pair_requests": self.pair_log, "place_requests": self.place_log, "link_requests": self.link_log}
        merged = sorted(((r["seq"], log, r) for log in steps for r in self.requests(log)), key=lambda x: x[:2])
        out = set()
        for seq, log, self.only in merged:
            status = steps[log]()[seq]
            out.add((log, seq, status[0] if isinstance(status, tuple) else status))
            if watch:
                watch(log, self.only)
        self.only = None
        return out

    # Tables as row sets

    def table(self, name: str) -> set:
        if name == "stored_files":
            return {(k, *v) for k, v in self.files.items()}
        if name == "disks":
            return {(k, *v) for k, v in self.disks.items()}
        if name == "ram_modules":
            return {(k, *v) for k, v in self.rams.items()}
        if name == "file_placements":
            return set(self.placements)
        return set(self.attachments)
