-- Visitors with a search whose top two rows differed between the arms.
SELECT DISTINCT visitor_key
FROM clickstream_session
WHERE session_key IN (
  SELECT session_key FROM session_search
  WHERE same_top_rows_flag = 0
    AND first_slot_first_row_flag + second_slot_first_row_flag + third_slot_first_row_flag
        + fourth_slot_second_row_flag + fifth_slot_second_row_flag + sixth_slot_second_row_flag < 6)
