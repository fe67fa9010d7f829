-- requires: staged_messages
SELECT * FROM staged_messages
