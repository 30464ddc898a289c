"""A synthetic log of 31 events, small enough to compute every expected report by hand."""

from tests.events import DAY, day, event, finish, ping, registration, start

EVENTS = [
    registration(1, 0, "u1", "ana", "SRB"),
    registration(2, 0, "u2", "bob", "USA", "Android"),
    registration(3, 0, "u3", "cy", "USA"),
    registration(4, DAY, "u4", "dee", "DEU", "Android"),
    registration(5, 0, "u5", "  "),
    # Gaps of 120 and 121 seconds, then a session on the next day.
    ping(10, 100, "u1"),
    ping(11, 220, "u1"),
    ping(12, 300, "u1"),
    ping(13, 421, "u1", "Android"),
    ping(14, DAY + 100, "u1", "Android"),
    ping(15, DAY + 200, "u1", "Android"),
    # A session spanning both operating systems.
    ping(16, 150, "u2"),
    ping(17, 260, "u2", "Android"),
    # A later duplicate, an unknown OS and an unknown event type do not extend the session.
    ping(18, 500, "u3"),
    ping(19, 530, "u3"),
    ping(19, 600, "u3"),
    ping(20, 560, "u3", "Windows"),
    event(21, 570, "purchase", "u3"),
    # A match whose map and outcome need repair.
    start(30, 160, "u1", "u2", "m2"),
    start(31, 160, "u2", "u1", None),
    finish(32, 260, "u1", "u2", 7, "m2"),
    finish(33, 260, "u2", "u1", 0, "m2"),
    # A draw reported by only one player, after u2's session ends.
    start(34, 270, "u2", "u1", "m1"),
    finish(35, 290, "u2", "u1", 0.5, "m1"),
    # A match spanning midnight.
    start(36, DAY - 10, "u1", "u2", "m2"),
    finish(37, DAY + 150, "u1", "u2", 0, "m2"),
    # A win by the unregistered player.
    start(38, 7 * DAY, "u5", "u2", "m2"),
    finish(39, 7 * DAY + 60, "u5", "u2", 1, "m2"),
    # A self-match, an unrecoverable event, and a start with no finish.
    start(40, 505, "u3", "u3", "m2"),
    finish(41, 520, "u3", "u1", 1, "nowhere"),
    start(42, 510, "u3", "u1", "m3"),
]

USER_STATS = [
    ("u1", "ana", "SRB", "Harbour", 0.5, 300, 1 / 3, 1.0, day(0)),
    ("u2", "bob", "USA", "Harbour", 1 / 3, 110, 0.25, 4.0, day(0)),
    ("u3", "cy", "USA", None, None, 30, 0.0, 0.0, day(0)),
    ("u4", "dee", "DEU", None, None, None, 0.0, None, day(1)),
]

MAP_STATS = [
    ("m2", day(7), 60.0, None, 1),
    ("m2", day(1), 160.0, "ana", 1),
    ("m2", day(0), 100.0, "ana", 1),
    ("m1", day(0), 20.0, "ana", 1),
]
