-- The screen's rules applied to the combined panel.
WITH saved_panel AS ${combined_panel}
SELECT * FROM ${scored_panel}
