SELECT abbreviation AS team, name, league, division FROM franchises WHERE sport = 'mlb'
