"""Definitions of the four NFL feeds."""

from scorelake.plans.definitions import Feed

GAME_KEY = ("game_id",)
PLAY_KEY = ("game_id", "play_id")
PLAYER_WEEK_KEY = ("player_id", "season", "week")


def _make_feed(name: str, id_column: str) -> Feed:
    source = f"nflreadpy.{name}"
    return Feed(
        sport="nfl", name=name, landed=f"nfl_{name}", source=source, id_column=id_column
    )


PLAY_BY_PLAY = _make_feed("play_by_play", "game_id")
WEEKLY_STATS = _make_feed("weekly_stats", "player_id")
ROSTERS = _make_feed("rosters", "player_id")
SCHEDULES = _make_feed("schedules", "game_id")
ALL = (PLAY_BY_PLAY, WEEKLY_STATS, ROSTERS, SCHEDULES)
