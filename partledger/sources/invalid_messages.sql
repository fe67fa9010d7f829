-- requires: staged_messages
SELECT msg_offset, reason FROM judged WHERE reason IS NOT NULL
