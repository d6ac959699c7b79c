SELECT * FROM answer_response_times
