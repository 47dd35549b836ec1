"""Tweet and plain-text analytics on Spark DataFrames.

Raw JSON-lines tweet captures become validated tweet tables; from them the
library exports tweets by language, counts words and bigrams, and ranks the most
retweeted authors and tweets, as batch jobs and as restartable streams.
"""
