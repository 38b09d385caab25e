"""The data dictionary, stored as table metadata and shown by ``DESCRIBE TABLE``."""

TABLE_DESCRIPTIONS = {
    "stg_match_headers": "Revision and header of every loaded copy of a match document.",
    "stg_matches": "The current copy of each match, typed and cleaned but not repaired.",
    "stg_deliveries": "The balls of each match's current copy, super overs included.",
    "stg_players": "One row per player name, from the player feed or else from a roster.",
    "stg_teams": "The team feed, with one row for each team and file that lists it.",
    "int_match_results": "One row per match, with the result and the overall winner resolved.",
    "int_match_deliveries": "One row per ball, with the flags that totals are sums of.",
    "int_player_match_performance": "Totals per player and match, without super overs.",
    "dim_match": "Context and outcome of each match.",
    "dim_player": "Everyone named by the player feed or by a roster; the feed wins.",
    "dim_season": "The seasons in which matches were played.",
    "dim_team": "Every team that played or that the team feed lists, under its standard name.",
    "dim_venue": "The grounds at which matches were played.",
    "fact_matches": "One row per match: outcome, toss and margins.",
    "fact_deliveries": "One row per ball. Super overs are kept, so leave them out of totals.",
    "fact_player_performance": "Batting and bowling per player and match, without super overs.",
    "fact_season_results": "Each season's champion, if it had exactly one final, with a winner.",
    "bridge_match_team": "Each match once per side, with the opponent and whether the side won.",
    "bridge_player_match_team": "Who was picked for which team in each match.",
}

# Each column name has the same meaning in every table.
COLUMN_DESCRIPTIONS = {
    "match_id": "Record id of the match document; the same in all copies of a match.",
    "source_revision": "Revision that the document states; corrections raise it.",
    "info": "The header fields of the document, as the source spelled them.",
    "source_file": "Name of the file that the row was loaded from.",
    "file_hash": "SHA-256 of the file that the row was loaded from.",
    "loaded_at": "When that file was loaded.",
    "season": "Label of the season, such as 2022 or 2019/20.",
    "season_number": "The label as a number; null for a season that spans two years.",
    "event_stage": "Stage of the tournament, in lower case.",
    "match_date": "First day of the match.",
    "venue": "Name of the ground.",
    "standardized_venue": "Name of the ground as reports show it.",
    "team_1": "Standard name of the host.",
    "team_2": "Standard name of the visitor.",
    "toss_winner": "Team that won the toss.",
    "toss_decision": "What the toss winner chose, in lower case: bat or field.",
    "winner": "Team that won in regular play.",
    "eliminator": "Team that won the super over of a tied match.",
    "match_winner": "Overall winner, by regular play or by super over; null if undecided.",
    "winner_side": "The overall winner, provided that it is one of the two teams.",
    "result_type": "How the match ended: win, tie, no result, draw or unknown.",
    "result_method": "Rule that settled an interrupted match.",
    "win_by_runs": "Margin in runs; null unless the match was won by runs.",
    "win_by_wickets": "Margin in wickets; null unless the match was won by wickets.",
    "champion": "Winner of the season's only final.",
    "final_match_id": "The final that decided the season.",
    "delivery_id": "Match, innings, over and ball, joined with hyphens.",
    "innings_number": "Position of the innings in the match, from 0.",
    "over_number": "Number of the over in its innings, from 0.",
    "ball_number": "Position of the ball in its over, from 0; wides and no-balls take one too.",
    "batting_team": "Standard name of the side that was batting.",
    "is_super_over": "Whether the ball belongs to a tie-breaking super over.",
    "batter": "Player who faced the ball.",
    "bowler": "Player who bowled the ball.",
    "non_striker": "Batter at the bowler's end.",
    "batter_runs": "Runs off the bat.",
    "extra_runs": "Runs not off the bat.",
    "total_runs": "All runs from the ball.",
    "wides": "Runs given for a wide.",
    "no_balls": "Runs given for a no-ball.",
    "byes": "Runs taken although the ball touched neither bat nor batter.",
    "leg_byes": "Runs taken off the batter's body.",
    "penalty_runs": "Runs awarded by the umpires.",
    "player_out": "First player dismissed on the ball.",
    "dismissal_kind": "How that player was dismissed.",
    "is_non_boundary": "Whether four or six runs were run rather than hit to the boundary.",
    "team_wickets": "How many wickets the batting side lost on the ball.",
    "is_four": "1 for a boundary four; four runs that were run do not count.",
    "is_six": "1 for a boundary six.",
    "is_wicket": "Wickets that the batting side lost on the ball; can be more than 1.",
    "bowler_wickets": "Wickets on the ball that are credited to the bowler.",
    "bowler_runs_conceded": "Runs charged to the bowler: no byes, leg byes or penalties.",
    "is_ball_faced": "1 unless the ball was a wide.",
    "is_illegal_delivery": "1 for a wide or a no-ball, which has to be bowled again.",
    "player_name": "Name of the player, with its case kept.",
    "player_id": "Id from the player feed, or a hash of the name on a roster.",
    "playing_role": "Role according to the player feed.",
    "nationality": "Nationality according to the player feed.",
    "runs_scored": "Runs off the player's bat.",
    "balls_faced": "Balls faced, no-balls included and wides not.",
    "fours": "Boundary fours hit.",
    "sixes": "Boundary sixes hit.",
    "wickets": "Wickets credited to the player as bowler.",
    "runs_conceded": "Runs charged to the player as bowler.",
    "balls_bowled": "Legal balls bowled.",
    "strike_rate": "Runs per 100 balls faced; 0 without a ball faced.",
    "bowling_average": "Runs conceded per wicket; null without a wicket.",
    "team_name": "Standard name of the team.",
    "team_id": "Id from the team feed, or the team key.",
    "short_name": "Abbreviation according to the team feed.",
    "opponent": "Standard name of the other side.",
    "is_win": "1 if the team won the match, also by super over.",
    "match_key": "Key of the match in dim_match.",
    "season_key": "Key of the season in dim_season.",
    "venue_key": "Key of the ground in dim_venue.",
    "team_key": "Key of the team in dim_team.",
    "team_1_key": "Key of the host in dim_team.",
    "team_2_key": "Key of the visitor in dim_team.",
    "winner_key": "Key of the overall winner in dim_team; null if undecided.",
    "batting_team_key": "Key of the batting side in dim_team.",
    "player_key": "Key of the player in dim_player.",
    "batter_key": "Key of the batter in dim_player.",
    "bowler_key": "Key of the bowler in dim_player.",
    "delivery_key": "Key of the ball.",
    "performance_key": "Key of the player in the match; equals player_match_key.",
    "player_match_key": "Key of the player in the match; equals performance_key.",
    "match_team_key": "Key of the team in the match.",
}
