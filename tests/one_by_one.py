"""Brute-force reference implementation of log replay that processes requests sequentially."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from statistics import median

from tests.helpers import to_epoch_seconds


def normalize_name(name):
    if name is None:
        return None
    base_chars = [
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    ]
    return "".join(base_chars).lower().rstrip(" ")


class SequentialReplay:
    """Replay a log, recording the final ``articles`` (by id), ``votes`` and per-request results.

    Writes whose seq is in ``undone`` are not applied. If ``collated``, votes and deletes match on
    normalized names, and a vote that doesn't match exactly one row inserts a new one.
    """

    def __init__(self, articles, votes, log, undone=(), collated=False):
        self.articles = {row[0]: row for row in articles}
        self.votes = list(votes)
        self.last_id = max((row[0] for row in articles + votes), default=0)
        self.accepted = []
        self.answers = []
        self.reads = []
        self.list_sizes = []
        self._undone, self._collated = undone, collated
        self._versions = {row[0]: [[row[2], None, None]] for row in articles}
        self._attempts = Counter()
        self._removed = defaultdict(list)
        self._first_feed = self.feed()
        for row in sorted(set(log)):
            self._handle(*row)

    def counts(self, id_, named_only=False):
        statuses = [
            v[2]
            for v in self.votes
            if v[0] == id_ and (v[1] is not None or not named_only)
        ]
        return statuses.count(1), statuses.count(-1)

    def feed(self):
        return {id_: (*row, *self.counts(id_)) for id_, row in self.articles.items()}

    def feed_changes(self):
        before, after = self._first_feed, self.feed()
        yield from (
            ("deleted", id_, *[None] * 5) for id_ in before.keys() - after.keys()
        )
        for id_, row in after.items():
            if row != before.get(id_):
                yield "updated" if id_ in before else "created", *row

    def versions(self):
        for id_, versions in self._versions.items():
            yield from (
                (id_, number, *version) for number, version in enumerate(versions, 1)
            )

    def moderator_actions(self):
        for name, attempts in self._attempts.items():
            authors = {author for author, _ in self._removed[name]} - {None}
            ages = [float(age) for _, age in self._removed[name]]
            yield name, attempts, len(ages), len(authors), (
                median(ages) if ages else None
            )

    def _handle(self, seq, ts, method, auth, user, role, id_, like, dislike, text):
        role = role if auth == "valid" and user is not None else None
        article = self.articles.get(id_)
        is_owner = role == "publisher" and article and article[3] == user
        is_collated_owner = (
            role == "publisher"
            and article
            and normalize_name(article[3]) == normalize_name(user)
        )
        can_delete = (
            is_owner
            or self._collated
            and is_collated_owner
            or role == "moderator"
            and article
        )
        is_insert = method == "POST" and role == "publisher" and text is not None
        if method == "GET":
            return self._read(seq, "anonymous" if auth == "none" else role, id_)
        if method == "DELETE" and role == "moderator":
            self._attempts[user] += 1
        self.last_id += is_insert
        if seq in self._undone:
            return
        if is_insert:
            id_ = self.last_id
            self.articles[id_] = (id_, ts.replace(microsecond=0), text, user)
            self._versions[id_] = [[text, seq, None]]
        elif method == "DELETE" and can_delete:
            del self.articles[id_]
            self._versions[id_][-1][2] = seq
            if role == "moderator":
                self._removed[user].append(
                    (article[3], to_epoch_seconds(ts) - to_epoch_seconds(article[1]))
                )
        elif method == "PUT" and is_owner and text:
            self.articles[id_] = (id_, article[1], text, user)
            if text != article[2]:
                self._versions[id_][-1][2] = seq
                self._versions[id_].append([text, seq, None])
        elif method == "PATCH" and role == "publisher" and article and like != dislike:
            self._vote(id_, user, like - dislike)
        else:
            return
        self.accepted.append((seq,))
        if method != "DELETE":
            self.answers.append(
                (seq, method, *self.articles[id_], *self.counts(id_, True))
            )

    def _read(self, seq, viewer, id_):
        if viewer not in ("anonymous", "publisher", "moderator"):
            return
        if id_ is None:
            found = bool(self.articles) or viewer != "publisher"
            self.list_sizes.append(
                (seq, viewer, len(self.articles), 200 if found else 404)
            )
        elif found := id_ in self.articles:
            counts = self.counts(id_, named_only=viewer == "publisher")
            visible_counts = (None, None) if viewer == "anonymous" else counts
            self.reads.append((seq, viewer, *self.articles[id_], *visible_counts))
        if found:
            self.accepted.append((seq,))

    def _vote(self, id_, user, status):
        matches = [
            vote
            for vote in self.votes
            if vote[0] == id_ and normalize_name(vote[1]) == normalize_name(user)
        ]
        if not self._collated:
            self.votes = [vote for vote in self.votes if vote[:2] != (id_, user)]
        elif len(matches) == 1:
            self.votes.remove(matches[0])
            user = matches[0][1]
        self.votes.append((id_, user, status))
