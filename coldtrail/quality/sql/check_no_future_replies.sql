SELECT loaded_at, reply_id, received_on FROM stg_replies WHERE received_on > loaded_at
