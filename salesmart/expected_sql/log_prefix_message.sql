SELECT LogType, Message, substring(CASE upper(LogType) WHEN 'S' THEN 'Success! ' WHEN 'I' THEN 'Information! ' WHEN 'W' THEN 'Warning! '
       WHEN 'E' THEN 'Error! ' ELSE 'Event Type Not Known! Message: ' END || Message, 1, 4000) AS Prefixed FROM etl_log_events
