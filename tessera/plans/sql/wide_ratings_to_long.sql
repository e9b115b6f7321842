-- The user-by-movie matrix as one row per user and non-empty cell.
UNPIVOT ratings_wide ON COLUMNS(* EXCLUDE (user_name)) INTO NAME movie VALUE rating
