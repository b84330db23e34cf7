SELECT DISTINCT ProcessName, 'Error Number: 50000. Error Severity: 16. Error State: 1. Error Procedure: '
       || COALESCE(ProcessName, '') || '. Error Line: . Error Message: Process failed.' AS Text FROM etl_log_events
