-- uses: learning_curve
WITH curve AS (
    SELECT *, row_number() OVER (ORDER BY round_no) AS place FROM learning_curve WHERE split = 'val'
), progress AS (
    SELECT round_no, place, unnest([50, 10, 1]) AS patience, best_place, is_last
    FROM (SELECT *, arg_min(place, (log_loss, place)) OVER (ORDER BY place) AS best_place,
                 place = max(place) OVER () AS is_last
          FROM curve)
), stops AS (
    SELECT *, place - best_place >= patience AS stopped_early
    FROM progress
    WHERE stopped_early OR is_last
    QUALIFY place = min(place) OVER (PARTITION BY patience)
)
SELECT patience, best.round_no AS best_round, stops.round_no AS stop_round, stopped_early,
       best.log_loss AS val_log_loss, best.auc AS val_auc
FROM stops
JOIN curve AS best ON best.place = best_place
